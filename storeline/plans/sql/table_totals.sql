-- uses: newest_customers, newest_products, newest_orders, newest_order_items
SELECT
    (SELECT count(*) FROM newest_customers WHERE NOT deleted) AS customers,
    (SELECT count(*) FROM newest_products WHERE NOT deleted) AS products,
    (SELECT count(*) FROM newest_orders WHERE NOT deleted) AS orders,
    (SELECT count(*) FROM newest_order_items WHERE NOT deleted) AS order_items
