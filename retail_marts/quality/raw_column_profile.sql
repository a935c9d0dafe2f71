WITH cells AS (
    SELECT 'orders_raw' AS table_name, column_name, value
    FROM orders_raw
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (invoice_no, stock_code, quantity, invoice_date, customer_id)
    )
    UNION ALL
    SELECT 'products_raw', column_name, value
    FROM products_raw
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (stock_code, description, unit_price))
    UNION ALL
    SELECT 'customers_raw', column_name, value
    FROM customers_raw
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, country))
),
raw_columns (table_name, column_name, readable) AS (
    VALUES
        ('orders_raw', 'invoice_no', NULL),
        ('orders_raw', 'stock_code', NULL),
        ('orders_raw', 'quantity', (SELECT count(quantity) FROM order_lines)),
        ('orders_raw', 'invoice_date', (SELECT count(invoice_date) FROM order_lines)),
        ('orders_raw', 'customer_id', NULL),
        ('products_raw', 'stock_code', NULL),
        ('products_raw', 'description', NULL),
        ('products_raw', 'unit_price', (SELECT count(unit_price) FROM unvalidated_products)),
        ('customers_raw', 'customer_id', NULL),
        ('customers_raw', 'country', NULL)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    coalesce(count(value) - readable, 0) AS unreadable_count,
    max(length(value))::INTEGER AS max_length
FROM raw_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, readable
