-- uses: staged
WITH daily AS (SELECT order_date, CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS total_revenue FROM stg_done_lines GROUP BY order_date),
r AS (
    SELECT order_date, total_revenue,
           max(total_revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max,
           min(total_revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min
    FROM daily
)
SELECT *, total_revenue = running_max AS is_new_high FROM r
