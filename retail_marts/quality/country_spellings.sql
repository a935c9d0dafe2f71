SELECT
    country,
    first_value(country) OVER (
        PARTITION BY nfc_normalize(lower(trim(country, ' '))) ORDER BY num_customers DESC, country
    ) AS usual_spelling,
    num_customers
FROM (SELECT country, count(DISTINCT customer_id) AS num_customers FROM customers GROUP BY country)
QUALIFY country <> usual_spelling
