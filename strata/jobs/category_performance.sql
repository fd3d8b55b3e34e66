-- uses: staged
WITH l AS (SELECT d.*, p.category, p.cost FROM stg_done_lines d JOIN stg_products p USING (product_id)),
per AS (
    SELECT category, count(DISTINCT order_id) AS orders, sum(quantity) AS items, sum(line_rev) AS rev,
           count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
           sum(unit_price) AS ps, count(*) AS nl, sum(quantity * cost) AS cst
    FROM l GROUP BY category
)
SELECT category, orders, CAST(items AS BIGINT) AS items, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue, customers, products,
       CAST(((CAST((ps) * 1000000 AS HUGEINT) * 2 + (nl) * 10000) // (2 * (nl) * 10000))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) AS avg_unit_price,
       CASE WHEN rev <> 0 THEN CAST((sign((rev - cst)) * ((abs(CAST(((rev - cst)) * 1000000 AS HUGEINT)) * 20000 + CAST((rev) * 1000000 AS HUGEINT)) // (2 * CAST((rev) * 1000000 AS HUGEINT))))::DECIMAL(18,0) * 0.01 AS DECIMAL(7,2)) END AS margin_pct
FROM per
