-- uses: staged
WITH per AS (SELECT product_id, sum(line_rev) AS rev FROM stg_done_lines GROUP BY product_id),
r AS (
    SELECT *, row_number() OVER (ORDER BY rev DESC, product_id) AS pos,
           sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
           sum(rev) OVER () AS tot
    FROM per
)
SELECT CAST(pos AS INTEGER) AS position, product_id, CAST(round(rev, 2) AS DECIMAL(15,2)) AS revenue,
       CAST(round(run, 2) AS DECIMAL(17,2)) AS running_revenue, CAST((sign(run) * ((abs(CAST((run) * 1000000 AS HUGEINT)) * 20000 + CAST((tot) * 1000000 AS HUGEINT)) // (2 * CAST((tot) * 1000000 AS HUGEINT))))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) AS cumulative_pct
FROM r
