WITH sizes AS (
    SELECT
        invoice_no,
        min(customer_id) AS customer_id,
        min(invoice_date) AS invoice_date,
        starts_with(invoice_no, 'C') AS is_cancellation,
        count(*) AS row_count,
        count(DISTINCT stock_code) AS product_count,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM order_lines
    GROUP BY invoice_no
),
revenues AS (
    SELECT invoice_no, round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
    FROM priced_lines
    GROUP BY invoice_no
)
SELECT * FROM sizes JOIN revenues USING (invoice_no)
