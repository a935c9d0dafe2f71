SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    within_hours,
    count(*) FILTER (file_hour <= invoice_date + to_hours(within_hours)) AS arrived,
    count(*) AS line_count,
    arrived / line_count AS arrived_share
FROM (SELECT *, unnest([1, 6, 24, 48, 168, 720]) AS within_hours FROM order_lines)
WHERE file_hour >= invoice_date
GROUP BY year, month, within_hours
