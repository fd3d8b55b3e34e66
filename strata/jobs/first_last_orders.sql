-- uses: staged
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS a,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS z
    FROM stg_orders WHERE order_status = 'completed'
),
f AS (SELECT customer_id, order_id, total_amount FROM d WHERE a = 1),
l AS (SELECT customer_id, order_id, total_amount FROM d WHERE z = 1)
SELECT f.customer_id, f.order_id AS first_order_id, f.total_amount AS first_amount,
       l.order_id AS last_order_id, l.total_amount AS last_amount,
       CAST(l.total_amount - f.total_amount AS DECIMAL(11,2)) AS growth
FROM f JOIN l USING (customer_id)
