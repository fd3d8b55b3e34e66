-- uses: staged
SELECT CAST(pos AS INTEGER) AS position, order_id, order_date, total_amount
FROM (SELECT *, row_number() OVER (ORDER BY order_date DESC, order_id) AS pos FROM stg_orders)
WHERE pos BETWEEN 101 AND 150
