-- uses: staged
WITH daily AS (SELECT order_date, CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS total_revenue FROM stg_done_lines GROUP BY order_date)
SELECT order_date, total_revenue,
       avg(CAST(total_revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_3,
       avg(CAST(total_revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centred_3,
       avg(CAST(total_revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS forward_3,
       avg(CAST(total_revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7
FROM daily
