-- uses: customer_360, product_performance, fulfillment_metrics, revenue_summary
SELECT
    (SELECT count(*) FROM customer_360) AS total_customers,
    (SELECT coalesce(sum(total_revenue), 0) FROM revenue_summary) AS total_revenue,
    (
        SELECT round((sum(total_revenue) * 1000)::HUGEINT // nullif(sum(total_orders), 0) * 0.001,
            2)
        FROM revenue_summary
    )::DECIMAL(12, 2) AS avg_order_value,
    (
        SELECT category FROM product_performance
        WHERE category IS NOT NULL
        GROUP BY category
        ORDER BY sum(total_units_sold) DESC, category
        LIMIT 1
    ) AS top_selling_category,
    (
        SELECT round(sum(delivery_days) * 1000 // count(delivery_days) * 0.001, 2)
        FROM fulfillment_metrics
    )::DECIMAL(12, 2) AS avg_delivery_days,
    (
        SELECT round(count(delivered_at) * 100000 // nullif(count(*), 0) * 0.00001, 4)
        FROM fulfillment_metrics
    )::DECIMAL(5, 4) AS fulfillment_rate
