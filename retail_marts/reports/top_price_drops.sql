WITH prices AS (
    SELECT
        stock_code,
        arg_max_null(unit_price, since) FILTER (
            since < (SELECT date_trunc('month', max(batch_date)) FROM product_updates)
        ) AS old_price,
        arg_max_null(unit_price, since) AS new_price
    FROM product_steps
    GROUP BY stock_code
),
drops AS (
    SELECT *, round(old_price::DECIMAL(24, 8) - new_price::DECIMAL(24, 8), 2)::DOUBLE AS price_drop
    FROM prices
)
SELECT row_number() OVER (ORDER BY price_drop DESC, stock_code)::INTEGER AS rank, *
FROM drops
WHERE price_drop > 0
QUALIFY rank <= 3
