-- uses: staged
WITH c AS (
    SELECT 'raw' AS layer, 'customers' AS table_name, (SELECT count(*) FROM customer_feed) AS n
    UNION ALL SELECT 'raw', 'products', (SELECT count(*) FROM product_feed)
    UNION ALL SELECT 'raw', 'orders', (SELECT count(*) FROM order_feed)
    UNION ALL SELECT 'raw', 'order_items', (SELECT count(*) FROM order_line_feed)
    UNION ALL SELECT 'staging', 'customers', (SELECT count(*) FROM stg_customers)
    UNION ALL SELECT 'staging', 'products', (SELECT count(*) FROM stg_products)
    UNION ALL SELECT 'staging', 'orders', (SELECT count(*) FROM stg_orders)
    UNION ALL SELECT 'staging', 'order_items', (SELECT count(*) FROM stg_order_items)
),
l AS (
    SELECT 1 - (SELECT count(*) FROM stg_customers) / (SELECT count(DISTINCT customer_id) FROM customer_feed) AS loss
)
SELECT layer, table_name, 'table_rows' AS check_name, CAST(n AS DOUBLE) AS value, n > 0 AS passed FROM c
UNION ALL
SELECT 'flow', 'customers', 'customer_loss', loss, loss < 0.20 FROM l
