SELECT customer_id, country
FROM customers
