SELECT
    customer_id,
    min(invoice_date) AS first_order_at,
    max(invoice_date) AS last_order_at,
    count(DISTINCT invoice_no) AS invoice_count,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM priced_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
