SELECT country, round(coalesce(sum(amount), 0), 2)::DOUBLE AS total_revenue
FROM unvalidated_lines
GROUP BY country
