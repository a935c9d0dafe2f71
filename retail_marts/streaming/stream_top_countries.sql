SELECT country, count(DISTINCT customer_id) AS num_customers
FROM current_customers
GROUP BY country
ORDER BY num_customers DESC, country
LIMIT 10
