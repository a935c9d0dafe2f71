WITH parsed_orders AS (
    SELECT
        raw,
        * REPLACE (
            TRY_CAST(
                regexp_extract(quantity, '^[\s\v]*([+-]?[0-9]+)(\.[0-9]*)?[\s\v]*$', 1) AS INTEGER
            ) AS quantity,
            CASE
                WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
                    AND invoice_date NOT LIKE '%/0000 %'
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
            END AS invoice_date
        )
    FROM orders_raw AS raw
),
order_lines AS (SELECT * EXCLUDE raw FROM parsed_orders),
order_verdicts AS (
    SELECT
        raw,
        concat_ws(
            ',',
            if(invoice_no IS NULL, 'invoice_no', NULL),
            if(regexp_matches(stock_code, '^[0-9]'), NULL, 'stock_code'),
            if(quantity IS NULL, 'quantity', NULL),
            if(invoice_date IS NULL, 'invoice_date', NULL)
        ) AS failed
    FROM parsed_orders
),

-- The first export, with a null date, and the daily batches.
product_rows AS (
    SELECT
        stock_code,
        trim(description, ' ') AS description,
        CASE
            WHEN regexp_matches(unit_price, '^[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*$')
                AND isfinite(TRY_CAST(unit_price AS DOUBLE))
            THEN TRY_CAST(unit_price AS DOUBLE)
        END AS unit_price,
        batch_date,
        (regexp_matches(stock_code, '^[0-9]') AND description IS NOT NULL) IS TRUE AS is_valid
    FROM (SELECT * FROM products_raw UNION ALL BY NAME SELECT * FROM product_updates)
),
customer_rows AS (
    SELECT *
    FROM (SELECT * FROM customers_raw UNION ALL BY NAME SELECT * FROM customer_updates)
    WHERE customer_id IS NOT NULL AND country IS NOT NULL
),

unvalidated_products AS (
    SELECT stock_code, description, unit_price FROM product_rows WHERE batch_date IS NULL
),
products AS (
    SELECT stock_code, description, unit_price
    FROM product_rows
    WHERE batch_date IS NULL AND is_valid
),
customers AS (SELECT customer_id, country FROM customer_rows WHERE batch_date IS NULL),

-- Plain joins, in which repeated keys multiply lines. Amounts are exact decimals.
priced_lines AS (
    SELECT *, quantity * unit_price::DECIMAL(24, 8) AS amount
    FROM order_lines LEFT JOIN products USING (stock_code)
),
lines AS (SELECT * FROM priced_lines LEFT JOIN customers USING (customer_id)),
unvalidated_lines AS (
    SELECT *, quantity * unit_price::DECIMAL(24, 8) AS amount
    FROM order_lines
    LEFT JOIN unvalidated_products USING (stock_code)
    LEFT JOIN customers_raw USING (customer_id)
),

-- The batches that take effect for a key: its first, and each later one that has it once.
product_steps AS (
    SELECT
        stock_code,
        batch_date,
        coalesce(batch_date, DATE '0001-01-01') AS since,
        list((description, unit_price)) AS records,
        max(unit_price) AS unit_price
    FROM product_rows
    WHERE is_valid
    GROUP BY stock_code, batch_date
    QUALIFY count(*) = 1 OR row_number() OVER (PARTITION BY stock_code ORDER BY since) = 1
),
customer_steps AS (
    SELECT
        customer_id,
        coalesce(batch_date, DATE '0001-01-01') AS since,
        list(country) AS records,
        min(country) AS country
    FROM customer_rows
    GROUP BY customer_id, batch_date
    QUALIFY count(*) = 1 OR row_number() OVER (PARTITION BY customer_id ORDER BY since) = 1
),
current_products AS (
    SELECT stock_code, record[1] AS description, record[2] AS unit_price
    FROM (
        SELECT stock_code, CASE WHEN steps > 1 THEN latest ELSE original END AS record
        FROM (
            SELECT
                stock_code,
                count(*) AS steps,
                arg_max(records, since)[1] AS latest,
                unnest(arg_min(records, since)) AS original
            FROM product_steps
            GROUP BY stock_code
        )
    )
),
current_customers AS (
    SELECT customer_id, CASE WHEN steps > 1 THEN latest ELSE original END AS country
    FROM (
        SELECT
            customer_id,
            count(*) AS steps,
            arg_max(records, since)[1] AS latest,
            unnest(arg_min(records, since)) AS original
        FROM customer_steps
        GROUP BY customer_id
    )
),

baskets AS (
    SELECT DISTINCT invoice_no, stock_code
    FROM order_lines
    WHERE quantity > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
basket_counts AS (SELECT stock_code, count(*) AS baskets FROM baskets GROUP BY stock_code),
joint_purchases AS (
    SELECT pairs.*, of_a.baskets AS baskets_a, of_b.baskets AS baskets_b
    FROM (
        SELECT x.stock_code AS a, y.stock_code AS b, count(*) AS shared
        FROM baskets AS x
        JOIN baskets AS y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code
        GROUP BY ALL
        HAVING shared >= 5
    ) AS pairs
    JOIN basket_counts AS of_a ON of_a.stock_code = a
    JOIN basket_counts AS of_b ON of_b.stock_code = b
)
