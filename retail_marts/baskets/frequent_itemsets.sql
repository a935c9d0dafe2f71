WITH RECURSIVE contained AS (
    SELECT invoice_no, [stock_code] AS stock_codes, baskets AS basket_count
    FROM baskets JOIN basket_counts USING (stock_code)
    UNION ALL
    SELECT
        invoice_no,
        list_append(stock_codes, stock_code),
        count(*) OVER (PARTITION BY stock_codes, stock_code)
    FROM contained JOIN baskets USING (invoice_no)
    WHERE basket_count >= 20 AND len(stock_codes) < 4 AND stock_code > stock_codes[-1]
)
SELECT DISTINCT stock_codes, len(stock_codes)::INTEGER AS set_size, basket_count
FROM contained
WHERE basket_count >= 20
