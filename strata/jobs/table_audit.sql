WITH t AS (
    SELECT 'product_feed' AS table_name, (SELECT count(*) FROM product_feed) AS row_count, 8 AS column_count
    UNION ALL SELECT 'category_tree', (SELECT count(*) FROM category_tree), 4
    UNION ALL SELECT 'customer_feed', (SELECT count(*) FROM customer_feed), 9
    UNION ALL SELECT 'order_feed', (SELECT count(*) FROM order_feed), 8
    UNION ALL SELECT 'order_line_feed', (SELECT count(*) FROM order_line_feed), 8
    UNION ALL SELECT 'basket_feed', (SELECT count(*) FROM basket_feed), 11
    UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), 10
    UNION ALL SELECT 'employee_sales', (SELECT count(*) FROM employee_sales), 5
    UNION ALL SELECT 'employee_csv_lines', (SELECT count(*) FROM employee_csv_lines), 4
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(column_count AS INTEGER) AS column_count,
       CASE WHEN row_count > 0 THEN 'ok' ELSE 'empty' END AS status
FROM t
