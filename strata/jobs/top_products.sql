-- uses: staged
WITH per AS (
    SELECT product_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS revenue
    FROM stg_done_lines GROUP BY product_id
),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rk FROM per)
SELECT CAST(rk AS INTEGER) AS rank, product_id, p.product_name, p.category, orders, quantity, revenue
FROM r LEFT JOIN stg_products p USING (product_id) WHERE rk <= 10
