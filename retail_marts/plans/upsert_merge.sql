WITH batch AS (
    SELECT customer_id, country, count(*) OVER (PARTITION BY customer_id, batch_date) AS copies
    FROM customer_updates
    QUALIFY customer_id IS NULL OR batch_date = max(batch_date) OVER (PARTITION BY customer_id)
)
SELECT
    stored.customer_id,
    if(copies = 1, batch.country, stored.country) AS country,
    if(copies = 1, 'updated', 'kept') AS action
FROM customers_raw AS stored
LEFT JOIN batch ON batch.customer_id = stored.customer_id AND copies = 1
UNION ALL
SELECT customer_id, country, 'inserted' FROM batch ANTI JOIN customers_raw USING (customer_id)
UNION ALL
SELECT customer_id, country, 'refused'
FROM batch SEMI JOIN customers_raw USING (customer_id)
WHERE copies > 1
