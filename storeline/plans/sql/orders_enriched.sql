-- uses: exact_order_lines
SELECT * REPLACE (
    unit_price_eur::DOUBLE AS unit_price_eur,
    line_total_eur::DOUBLE AS line_total_eur,
    order_total_eur::DOUBLE AS order_total_eur,
    product_list_price_eur::DOUBLE AS product_list_price_eur
)
FROM exact_order_lines
