-- uses: staged
WITH t AS (SELECT order_id, sum(line_rev) AS r FROM stg_item_rev GROUP BY order_id),
c AS (
    SELECT o.order_id, o.total_amount, CAST(round(coalesce(t.r, 0), 2) AS DECIMAL(15,2)) AS items_total
    FROM stg_orders o LEFT JOIN t USING (order_id)
)
SELECT order_id, total_amount, items_total, CAST(total_amount - items_total AS DECIMAL(16,2)) AS difference
FROM c WHERE abs(total_amount - items_total) > 0.01
