WITH daily AS (
    SELECT country, invoice_date::DATE AS order_date, round(coalesce(sum(amount), 0), 2) AS total
    FROM lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.country,
    today.order_date,
    today.total::DOUBLE AS revenue,
    sum(other.total) FILTER (other.order_date > today.order_date - 7)::DOUBLE AS revenue_7d,
    sum(other.total) FILTER (year(other.order_date) = year(today.order_date))::DOUBLE
        AS revenue_ytd,
    sum(other.total) FILTER (other.order_date = today.order_date - 364)::DOUBLE AS revenue_year_ago
FROM daily AS today
JOIN daily AS other
    ON other.country IS NOT DISTINCT FROM today.country AND other.order_date <= today.order_date
GROUP BY ALL
