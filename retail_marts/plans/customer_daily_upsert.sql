SELECT customer_id, country
FROM current_customers
