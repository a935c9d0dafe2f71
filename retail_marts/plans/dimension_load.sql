-- Read through CSV
SELECT 'products' AS dataset, * FROM products
UNION ALL BY NAME
SELECT 'rejected_products' AS dataset, stock_code, description, unit_price AS raw_price
FROM products_raw
WHERE stock_code IS NULL OR NOT regexp_matches(stock_code, '^[0-9]') OR description IS NULL
UNION ALL BY NAME
SELECT 'customers' AS dataset, * FROM customers
UNION ALL BY NAME
SELECT 'rejected_customers' AS dataset, *
FROM customers_raw
WHERE customer_id IS NULL OR country IS NULL
UNION ALL BY NAME (
    SELECT 'top_countries' AS dataset, country, count(DISTINCT customer_id) AS num_customers
    FROM customers
    GROUP BY country
    ORDER BY num_customers DESC, country
    LIMIT 10
)
