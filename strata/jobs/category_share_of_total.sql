-- uses: staged
WITH per AS (
    SELECT p.category, sum(d.line_rev) AS rev FROM stg_done_lines d JOIN stg_products p USING (product_id)
    GROUP BY p.category
),
t AS (SELECT *, sum(rev) OVER () AS tot FROM per)
SELECT category, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue, CAST((sign(rev) * ((abs(CAST((rev) * 1000000 AS HUGEINT)) * 20000 + CAST((tot) * 1000000 AS HUGEINT)) // (2 * CAST((tot) * 1000000 AS HUGEINT))))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) AS share_pct FROM t
