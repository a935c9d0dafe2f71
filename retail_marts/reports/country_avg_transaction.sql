SELECT country, round(sum(total), 2)::DOUBLE / count(total) AS avg_transaction_value
FROM (
    SELECT country, sum(amount) AS total
    FROM unvalidated_lines
    WHERE invoice_no IS NOT NULL
    GROUP BY country, invoice_no
)
GROUP BY country
