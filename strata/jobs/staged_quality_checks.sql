-- uses: staged
WITH r AS (
    SELECT 'duplicate_customer_id' AS check_name, (SELECT count(*) - count(DISTINCT customer_id) FROM stg_customers) AS failed_rows
    UNION ALL SELECT 'duplicate_email', (SELECT count(*) - count(DISTINCT email) FROM stg_customers)
    UNION ALL SELECT 'invalid_email', (SELECT count(*) FROM stg_customers
        WHERE NOT coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false))
    UNION ALL SELECT 'null_customer_name', (SELECT count(*) FROM stg_customers WHERE customer_name IS NULL)
    UNION ALL SELECT 'negative_price', (SELECT count(*) FROM stg_products WHERE price < 0)
    UNION ALL SELECT 'negative_cost', (SELECT count(*) FROM stg_products WHERE cost < 0)
    UNION ALL SELECT 'orphan_order_customer', (SELECT count(*) FROM stg_orders
        WHERE customer_id NOT IN (SELECT customer_id FROM stg_customers))
    UNION ALL SELECT 'orphan_item_order', (SELECT count(*) FROM stg_order_items
        WHERE order_id NOT IN (SELECT order_id FROM stg_orders))
    UNION ALL SELECT 'orphan_item_product', (SELECT count(*) FROM stg_order_items
        WHERE product_id NOT IN (SELECT product_id FROM stg_products))
    UNION ALL SELECT 'order_before_signup', (SELECT count(*) FROM stg_orders o JOIN stg_customers c USING (customer_id)
        WHERE o.order_date < c.signup_date)
    UNION ALL SELECT 'discount_out_of_range', (SELECT count(*) FROM stg_order_items
        WHERE discount_percent < 0 OR discount_percent > 100)
    UNION ALL SELECT 'status_domain', (SELECT count(*) FROM stg_orders
        WHERE NOT coalesce(order_status IN ('completed', 'pending', 'cancelled', 'returned'), false))
    UNION ALL SELECT 'category_domain', (SELECT count(*) FROM stg_products
        WHERE NOT coalesce(category IN ('Electronics', 'Clothing', 'Food', 'Books', 'Home', 'Sports', 'Toys'), false))
)
SELECT check_name, CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed FROM r
