WITH monthly AS (
    SELECT
        line.stock_code,
        date_trunc('month', invoice_date)::DATE AS month,
        sum(quantity) AS units,
        sum(quantity * unit_price::DECIMAL(24, 8)) AS earned
    FROM order_lines AS line
    ASOF JOIN product_steps AS product
        ON product.stock_code = line.stock_code AND product.since <= invoice_date::DATE
    WHERE quantity > 0 AND unit_price IS NOT NULL
    GROUP BY ALL
),
effects AS (
    SELECT
        month,
        count(this.earned) AS products_sold,
        round(coalesce(sum(last.earned), 0), 2) AS opening,
        round(
            coalesce(sum(this.units * (this.earned / this.units - last.earned / last.units)), 0)
                ::DECIMAL(30, 7),
            2
        ) AS price,
        round(coalesce(sum(this.earned) FILTER (last.units IS NULL), 0), 2) AS gained,
        round(coalesce(-sum(last.earned) FILTER (this.units IS NULL), 0), 2) AS lost,
        round(sum(this.earned), 2) AS closing
    FROM monthly AS this
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM monthly) AS last
        USING (stock_code, month)
    GROUP BY month
)
SELECT
    month,
    products_sold,
    opening::DOUBLE AS previous_revenue,
    price::DOUBLE AS price_effect,
    (closing - opening - price - gained - lost)::DOUBLE AS volume_effect,
    gained::DOUBLE AS new_products,
    lost::DOUBLE AS lost_products,
    closing::DOUBLE AS revenue
FROM effects
WHERE products_sold > 0
