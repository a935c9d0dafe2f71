SELECT
    'products' AS dimension,
    stock_code AS key_value,
    if(stock_code IN (SELECT stock_code FROM products_raw), 'rejected', 'missing') AS cause,
    count(*) AS line_count,
    min(invoice_date) AS first_seen,
    max(invoice_date) AS last_seen
FROM order_lines ANTI JOIN products USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY stock_code
UNION ALL
SELECT
    'customers',
    customer_id,
    if(customer_id IN (SELECT customer_id FROM customers_raw), 'rejected', 'missing'),
    count(*),
    min(invoice_date),
    max(invoice_date)
FROM order_lines ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
