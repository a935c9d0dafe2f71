SELECT
    a AS stock_code_a,
    b AS stock_code_b,
    shared AS basket_count,
    shared / baskets_a AS confidence_a_to_b,
    shared / baskets_b AS confidence_b_to_a,
    shared * (SELECT count(DISTINCT invoice_no) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM joint_purchases
WHERE a < b
