SELECT
    file_hour,
    count(*) AS line_count,
    count(*) FILTER (delay > 60) AS late_lines,
    count(*) FILTER (delay < 0) AS future_lines,
    count(*) FILTER (delay IS NULL) AS undated_lines,
    max(delay) AS max_delay_minutes,
    CASE WHEN lag(file_hour) OVER in_time IS NOT NULL THEN
        greatest(floor(epoch(file_hour - lag(file_hour) OVER in_time) / 3600)::BIGINT - 1, 0)
    END AS missing_hours_before
FROM (
    SELECT file_hour, floor((epoch(file_hour) - epoch(invoice_date)) / 60)::BIGINT AS delay
    FROM order_lines
)
GROUP BY file_hour
WINDOW in_time AS (ORDER BY file_hour)
