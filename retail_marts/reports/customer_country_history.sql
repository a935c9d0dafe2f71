SELECT
    customer_id,
    nullif(since, DATE '0001-01-01') AS valid_from,
    lead(since) OVER (PARTITION BY customer_id ORDER BY since) AS valid_to,
    country
FROM (
    SELECT *
    FROM customer_steps
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY since)
)
