-- uses: distinct_product_versions, newest_order_items, newest_orders
WITH levels AS (
    SELECT
        id, version_ms, inventory::BIGINT AS stock, stock - lag(inventory) OVER w AS rise,
        row_number() OVER w AS place
    FROM distinct_product_versions
    WHERE inventory IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY version_ms, log_offset)
), products AS (
    SELECT
        id, min(version_ms) AS start_ms, greatest(arg_min(stock, place), 0) AS start_units,
        arg_max(stock, place) AS recorded_units
    FROM levels
    GROUP BY id
), movements AS (
    SELECT id, start_ms AS at_ms, 0 AS kind, start_units AS units FROM products
    UNION ALL
    SELECT id, version_ms, 1, rise FROM levels WHERE rise > 0
    UNION ALL
    SELECT p.id, epoch_us(o.created_at) // 1000, 2, -l.quantity
    FROM newest_order_items l
    JOIN newest_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    WHERE NOT l.deleted AND NOT o.deleted AND l.quantity > 0
        AND epoch_us(o.created_at) // 1000 > p.start_ms
), running AS (
    SELECT *, sum(units) OVER (PARTITION BY id ORDER BY at_ms, kind) AS unfloored FROM movements
)
SELECT
    id AS product_id, start_units,
    coalesce(sum(units) FILTER (kind = 1), 0)::BIGINT AS restocked_units,
    coalesce(-sum(units) FILTER (kind = 2), 0)::BIGINT AS sold_units,
    greatest(-min(unfloored), 0)::BIGINT AS short_units,
    sum(units)::BIGINT + short_units AS replayed_units, recorded_units
FROM products JOIN running USING (id)
GROUP BY id, start_units, recorded_units
