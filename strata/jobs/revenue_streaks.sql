-- uses: staged
WITH daily AS (SELECT order_date, CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS total_revenue FROM stg_done_lines GROUP BY order_date),
s AS (SELECT sum(total_revenue) AS tot, count(*) AS n FROM daily),
f AS (SELECT order_date, total_revenue * n > tot AS up FROM daily, s),
i AS (
    SELECT order_date, up,
           sum(CASE WHEN up THEN 0 ELSE 1 END) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl
    FROM f
)
SELECT min(order_date) AS start_date, max(order_date) AS end_date, CAST(count(*) AS INTEGER) AS length
FROM i WHERE up GROUP BY isl
