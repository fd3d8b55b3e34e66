-- uses: staged
WITH d AS (
    SELECT o.*, c.customer_segment FROM stg_orders o JOIN stg_customers c USING (customer_id)
    WHERE o.order_status = 'completed'
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_segment ORDER BY total_amount DESC, order_id) AS pos,
           sum(total_amount) OVER (PARTITION BY customer_segment) AS st
    FROM d
),
rep AS (SELECT customer_id, count(*) >= 2 AS rb FROM d GROUP BY customer_id),
top AS (SELECT * FROM r WHERE pos <= 3)
SELECT customer_segment, CAST(pos AS INTEGER) AS position, order_id, top.customer_id, total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY customer_segment ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(12,2)) AS running_total,
       CAST(st AS DECIMAL(20,2)) AS segment_total, rep.rb AS repeat_buyer
FROM top JOIN rep USING (customer_id)
