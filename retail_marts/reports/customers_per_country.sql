SELECT country, count(DISTINCT customer_id) AS num_customers
FROM customers_raw
GROUP BY country
