WITH effects AS (
    SELECT
        stock_code,
        batch_date,
        CASE
            WHEN lag(records) OVER in_time IS NULL THEN 'inserted'
            WHEN len(list_distinct(records || lag(records) OVER in_time)) = 1 THEN 'unchanged'
            ELSE 'updated'
        END AS effect
    FROM product_steps
    WINDOW in_time AS (PARTITION BY stock_code ORDER BY since)
),
batches AS (
    SELECT
        batch_date,
        count(*) AS received,
        count(*) FILTER (NOT is_valid) AS invalid,
        count(*) FILTER (is_valid AND effect = 'inserted') AS inserted,
        count(*) FILTER (is_valid AND effect IS NULL) AS refused,
        count(*) FILTER (is_valid AND effect = 'unchanged') AS unchanged,
        count(*) FILTER (is_valid AND effect = 'updated') AS updated
    FROM product_rows LEFT JOIN effects USING (stock_code, batch_date)
    WHERE batch_date IS NOT NULL
    GROUP BY batch_date
)
SELECT
    *,
    (SELECT count(*) FROM products) + sum(inserted) OVER (ORDER BY batch_date)::BIGINT AS table_rows
FROM batches
