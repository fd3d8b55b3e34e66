WITH
stg_c1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landing_date) AS rn
        FROM customer_feed)
    WHERE rn = 1
),
stg_c2 AS (
    SELECT customer_id,
           array_to_string(list_transform(
               string_split(trim(regexp_replace(customer_name, '\s+', ' ', 'g')), ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS customer_name,
           email,
           coalesce(country, 'Unknown') AS country,
           signup_date,
           coalesce(customer_segment, 'Standard') AS customer_segment
    FROM stg_c1
    WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false)
      AND customer_name IS NOT NULL AND signup_date IS NOT NULL
),
stg_customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY signup_date, customer_id) AS rn
        FROM stg_c2)
    WHERE rn = 1
),
stg_p1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landing_date) AS rn
        FROM product_feed)
    WHERE rn = 1
),
stg_products AS (
    SELECT product_id,
           array_to_string(list_transform(
               string_split(trim(regexp_replace(product_name, '\s+', ' ', 'g')), ' '),
               lambda w: upper(w[1]) || lower(w[2:])), ' ') AS product_name,
           category, price, cost
    FROM stg_p1
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND cost IS NOT NULL
      AND price >= 0 AND cost >= 0
),
stg_o1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landing_date) AS rn
        FROM order_feed)
    WHERE rn = 1
),
stg_orders AS (
    SELECT order_id, customer_id, order_date, order_status, channel, total_amount
    FROM stg_o1
    WHERE customer_id IN (SELECT customer_id FROM stg_customers)
      AND order_status IN ('completed', 'pending', 'cancelled', 'returned')
      AND total_amount >= 0 AND order_date IS NOT NULL
),
stg_i1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY landing_date) AS rn
        FROM order_line_feed)
    WHERE rn = 1
),
stg_item_rev AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
           CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_percent) * 0.01 AS line_rev
    FROM stg_i1
    WHERE order_id IN (SELECT order_id FROM stg_orders)
      AND product_id IN (SELECT product_id FROM stg_products)
      AND quantity > 0 AND unit_price >= 0 AND discount_percent BETWEEN 0 AND 100
),
stg_order_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_percent,
           CAST(round(line_rev, 2) AS DECIMAL(10,2)) AS line_total
    FROM stg_item_rev
),
stg_done_lines AS (
    SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, i.product_id, i.quantity,
           i.unit_price, i.discount_percent, i.line_rev
    FROM stg_item_rev i JOIN stg_orders o USING (order_id)
    WHERE o.order_status = 'completed'
),
