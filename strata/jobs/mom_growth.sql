-- uses: staged
WITH m AS (
    SELECT strftime(order_date, '%Y-%m') AS ym, CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS rev FROM stg_done_lines GROUP BY 1
),
l AS (SELECT ym, rev, lag(rev) OVER (ORDER BY ym) AS prev FROM m)
SELECT ym AS year_month, rev AS total_revenue, prev AS previous_revenue, CAST(rev - prev AS DECIMAL(16,2)) AS change,
       CASE WHEN prev <> 0 THEN CAST((sign((rev - prev)) * ((abs(CAST(((rev - prev)) * 1000000 AS HUGEINT)) * 20000 + CAST((prev) * 1000000 AS HUGEINT)) // (2 * CAST((prev) * 1000000 AS HUGEINT))))::DECIMAL(18,0) * 0.01 AS DECIMAL(10,2)) END AS change_pct
FROM l
