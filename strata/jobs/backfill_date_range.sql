SELECT * FROM (
    SELECT 'customers' AS raw_table, landing_date AS partition_date, count(*) AS row_count FROM customer_feed GROUP BY 2
    UNION ALL SELECT 'products', landing_date, count(*) FROM product_feed GROUP BY 2
    UNION ALL SELECT 'orders', landing_date, count(*) FROM order_feed GROUP BY 2
    UNION ALL SELECT 'order_items', landing_date, count(*) FROM order_line_feed GROUP BY 2
) WHERE partition_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
