WITH buyers AS (
    SELECT
        customer_id,
        (DATE '2025-01-01' - max(invoice_date::DATE) FILTER (quantity > 0))::INT AS recency_days,
        count(DISTINCT invoice_no) FILTER (quantity > 0) AS frequency,
        round(coalesce(sum(amount), 0), 2)::DOUBLE AS monetary
    FROM priced_lines
    WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMP '2025-01-01'
    GROUP BY customer_id
    HAVING recency_days IS NOT NULL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
