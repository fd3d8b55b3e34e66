-- uses: staged
WITH d AS (SELECT customer_id, order_id, order_date, total_amount FROM stg_orders WHERE order_status = 'completed'),
r AS (
    SELECT *,
           sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rr,
           sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rg,
           count(*) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rc
    FROM d
)
SELECT customer_id, order_id, order_date, total_amount, CAST(rr AS DECIMAL(20,2)) AS running_rows,
       CAST(rg AS DECIMAL(20,2)) AS running_range, rc AS running_count,
       CAST(((CAST(rr * 100 AS HUGEINT) * 2 + rc) // (2 * rc))::DECIMAL(18,0) * 0.01 AS DECIMAL(12,2)) AS running_avg
FROM r
