SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    stock_code,
    unit_price,
    row_number() OVER (
        PARTITION BY year, month ORDER BY unit_price DESC NULLS LAST, stock_code NULLS LAST
    ) AS rank
FROM order_lines LEFT JOIN unvalidated_products USING (stock_code)
