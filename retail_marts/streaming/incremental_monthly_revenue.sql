SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    country,
    count(*) AS line_count,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
    max(file_hour) AS last_file_hour
FROM lines
GROUP BY ALL
