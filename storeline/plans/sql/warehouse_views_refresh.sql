-- uses: table_totals
SELECT
    unnest(['orders_enriched', 'customers_clean', 'products_catalog', 'orders_with_campaign'])
        AS view_name,
    true AS ok,
    unnest([order_items, customers, products, order_items]) AS row_count,
    NULL::VARCHAR AS error
FROM table_totals
