-- uses: table_totals, top_products_by_units, top_products_by_revenue
-- uses: orders_timeseries, regions_summary, live_orders
WITH panel_rows (panel, position, cells) AS (
    SELECT 'table_totals', 1, to_json(t) FROM table_totals t
    UNION ALL
    SELECT
        'top_products_by_units', row_number() OVER (ORDER BY units_sold DESC, product, category),
        to_json(struct_update(t, revenue_eur := revenue_eur::TEXT))
    FROM top_products_by_units t
    UNION ALL
    SELECT
        'top_products_by_revenue', row_number() OVER (ORDER BY revenue_eur DESC, product, category),
        to_json(struct_update(t, revenue_eur := revenue_eur::TEXT))
    FROM top_products_by_revenue t
    UNION ALL
    SELECT
        'orders_timeseries', row_number() OVER (ORDER BY bucket_at),
        to_json(struct_update(t, revenue_eur := revenue_eur::TEXT))
    FROM orders_timeseries t
    UNION ALL
    SELECT
        'regions_summary', row_number() OVER (ORDER BY orders DESC, region),
        to_json(struct_update(
            t, revenue_eur := revenue_eur::TEXT, avg_order_value := avg_order_value::TEXT
        ))
    FROM regions_summary t
    UNION ALL
    SELECT
        'live_orders', row_number() OVER (ORDER BY created_at DESC, order_id DESC),
        to_json(struct_update(
            t, total := total::TEXT, created_at := date_trunc('second', created_at)
        ))
    FROM live_orders t
)
SELECT panel, position::INTEGER AS position, field, cells ->> field AS value
FROM (SELECT *, unnest(json_keys(cells)) AS field FROM panel_rows)
