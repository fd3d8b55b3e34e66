-- uses: staged
WITH r AS (
    SELECT 'customers' AS table_name, 'pk' AS constraint_name,
           (SELECT count(*) - count(DISTINCT customer_id) + count(*) FILTER (WHERE customer_id IS NULL) FROM stg_customers) AS violations
    UNION ALL SELECT 'customers', 'unique_email', (SELECT count(*) - count(DISTINCT email) FROM stg_customers)
    UNION ALL SELECT 'customers', 'not_null', (SELECT count(*) FROM stg_customers
        WHERE customer_name IS NULL OR email IS NULL OR signup_date IS NULL)
    UNION ALL SELECT 'customers', 'len_customer_name', (SELECT count(*) FROM stg_customers WHERE length(customer_name) > 200)
    UNION ALL SELECT 'customers', 'len_email', (SELECT count(*) FROM stg_customers WHERE length(email) > 200)
    UNION ALL SELECT 'customers', 'len_country', (SELECT count(*) FROM stg_customers WHERE length(country) > 100)
    UNION ALL SELECT 'customers', 'len_segment', (SELECT count(*) FROM stg_customers WHERE length(customer_segment) > 20)
    UNION ALL SELECT 'products', 'pk',
        (SELECT count(*) - count(DISTINCT product_id) + count(*) FILTER (WHERE product_id IS NULL) FROM stg_products)
    UNION ALL SELECT 'products', 'not_null', (SELECT count(*) FROM stg_products
        WHERE product_name IS NULL OR category IS NULL OR price IS NULL OR cost IS NULL)
    UNION ALL SELECT 'products', 'price_nonneg', (SELECT count(*) FROM stg_products WHERE price < 0)
    UNION ALL SELECT 'products', 'cost_nonneg', (SELECT count(*) FROM stg_products WHERE cost < 0)
    UNION ALL SELECT 'products', 'len_product_name', (SELECT count(*) FROM stg_products WHERE length(product_name) > 200)
    UNION ALL SELECT 'products', 'len_category', (SELECT count(*) FROM stg_products WHERE length(category) > 50)
    UNION ALL SELECT 'orders', 'pk',
        (SELECT count(*) - count(DISTINCT order_id) + count(*) FILTER (WHERE order_id IS NULL) FROM stg_orders)
    UNION ALL SELECT 'orders', 'not_null', (SELECT count(*) FROM stg_orders
        WHERE customer_id IS NULL OR order_date IS NULL OR order_status IS NULL OR total_amount IS NULL)
    UNION ALL SELECT 'orders', 'fk_customer', (SELECT count(*) FROM stg_orders
        WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM stg_customers))
    UNION ALL SELECT 'orders', 'amount_nonneg', (SELECT count(*) FROM stg_orders WHERE total_amount < 0)
    UNION ALL SELECT 'order_items', 'pk',
        (SELECT count(*) - count(DISTINCT order_item_id) + count(*) FILTER (WHERE order_item_id IS NULL) FROM stg_order_items)
    UNION ALL SELECT 'order_items', 'not_null', (SELECT count(*) FROM stg_order_items
        WHERE order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL)
    UNION ALL SELECT 'order_items', 'fk_order', (SELECT count(*) FROM stg_order_items
        WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM stg_orders))
    UNION ALL SELECT 'order_items', 'fk_product', (SELECT count(*) FROM stg_order_items
        WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM stg_products))
    UNION ALL SELECT 'order_items', 'quantity_pos', (SELECT count(*) FROM stg_order_items WHERE quantity <= 0)
    UNION ALL SELECT 'order_items', 'price_nonneg', (SELECT count(*) FROM stg_order_items WHERE unit_price < 0)
    UNION ALL SELECT 'order_items', 'discount_range', (SELECT count(*) FROM stg_order_items
        WHERE discount_percent < 0 OR discount_percent > 100)
)
SELECT table_name, constraint_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
