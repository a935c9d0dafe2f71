SELECT
    date_trunc('hour', invoice_date) AS window_start,
    country,
    count(*) AS line_count,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM lines
WHERE file_hour BETWEEN invoice_date AND invoice_date + INTERVAL 48 HOUR
GROUP BY ALL
