-- uses: staged
WITH per AS (
    SELECT customer_id, CAST(round(sum(line_rev), 2) AS DECIMAL(15,2)) AS revenue FROM stg_done_lines GROUP BY customer_id
),
t AS (SELECT *, CAST(ntile(5) OVER (ORDER BY revenue DESC, customer_id ASC) AS INTEGER) AS tile FROM per)
SELECT customer_id, revenue, tile,
       CASE WHEN tile = 1 THEN 'High' WHEN tile = 5 THEN 'Low' ELSE 'Medium' END AS value_segment
FROM t
