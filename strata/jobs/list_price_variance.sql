-- uses: staged
WITH i AS (
    SELECT strftime(o.order_date, '%Y-%m') AS order_month, i.product_id, i.quantity, i.unit_price,
           (SELECT max_by(p.price, p.landing_date) FROM product_feed p
            WHERE p.product_id = i.product_id AND p.landing_date <= o.order_date AND p.price >= 0) AS list_price
    FROM stg_order_items i JOIN stg_orders o USING (order_id)
    WHERE o.order_status = 'completed'
)
SELECT order_month, product_id,
       coalesce(sum(quantity) FILTER (WHERE list_price IS NOT NULL), 0) AS quantity,
       coalesce(sum(quantity * list_price), 0) AS list_value,
       coalesce(sum(quantity * unit_price) FILTER (WHERE list_price IS NOT NULL), 0) AS charged_value,
       coalesce(sum(quantity * (unit_price - list_price)), 0) AS variance,
       coalesce(sum(quantity) FILTER (WHERE unit_price < list_price), 0) AS below_list_quantity,
       coalesce(sum(quantity) FILTER (WHERE list_price IS NULL), 0) AS unpriced_quantity
FROM i GROUP BY 1, 2
