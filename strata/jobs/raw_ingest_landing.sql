SELECT 'customers' AS raw_table, landing_date AS partition_date, count(*) AS row_count,
       count(DISTINCT source_file) AS file_count FROM customer_feed WHERE landing_date <= DATE '2026-01-31' GROUP BY 2
UNION ALL
SELECT 'products', landing_date, count(*), count(DISTINCT source_file) FROM product_feed
WHERE landing_date <= DATE '2026-01-31' GROUP BY 2
UNION ALL
SELECT 'orders', landing_date, count(*), count(DISTINCT source_file) FROM order_feed
WHERE landing_date <= DATE '2026-01-31' GROUP BY 2
UNION ALL
SELECT 'order_items', landing_date, count(*), count(DISTINCT source_file) FROM order_line_feed
WHERE landing_date <= DATE '2026-01-31' GROUP BY 2
