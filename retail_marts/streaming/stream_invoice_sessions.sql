WITH gaps AS (
    SELECT
        *,
        invoice_date - lag(invoice_date) OVER (PARTITION BY invoice_no ORDER BY invoice_date) AS gap
    FROM order_lines
    WHERE invoice_no IS NOT NULL
        AND file_hour BETWEEN invoice_date AND invoice_date + INTERVAL 48 HOUR
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 60 MINUTE)
            OVER (PARTITION BY invoice_no ORDER BY invoice_date) AS session
    FROM gaps
)
SELECT
    invoice_no,
    min(invoice_date) AS first_line_at,
    max(invoice_date) AS last_line_at,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM numbered
GROUP BY invoice_no, session
