WITH x AS (
    SELECT 'products' AS dataset, 'price_outliers' AS rule, price AS v FROM product_feed
    UNION ALL SELECT 'orders', 'total_amount_outliers', total_amount FROM order_feed
    UNION ALL SELECT 'order_items', 'unit_price_outliers', unit_price FROM order_line_feed
),
i AS (
    SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY dataset) - 1 AS n FROM x WHERE v IS NOT NULL
    WINDOW w AS (PARTITION BY dataset ORDER BY v)
),
q AS (
    SELECT dataset, rule,
           max(v) FILTER (WHERE i = n // 4) + max(n % 4) * 0.25 * (max(v) FILTER (WHERE i = (n + 3) // 4) - max(v) FILTER (WHERE i = n // 4)) AS q1,
           max(v) FILTER (WHERE i = 3 * n // 4) + max(3 * n % 4) * 0.25 * (max(v) FILTER (WHERE i = (3 * n + 3) // 4) - max(v) FILTER (WHERE i = 3 * n // 4)) AS q3
    FROM i GROUP BY 1, 2
),
r AS (
    SELECT 'customers' AS dataset, 'phone_format' AS rule,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(phone, '\+?[\d\s\-\(\)]{10,}'), false)) AS failed_rows, false AS informational FROM customer_feed
    UNION ALL SELECT 'customers', 'signup_by_landing', count(*) FILTER (WHERE NOT coalesce(signup_date <= landing_date, false)), false FROM customer_feed
    UNION ALL SELECT 'products', 'price_covers_cost', count(*) FILTER (WHERE NOT coalesce(price >= cost, false)), false FROM product_feed
    UNION ALL SELECT 'orders', 'customer_id_type', 0, false
    UNION ALL SELECT 'orders', 'completed_positive',
           count(*) FILTER (WHERE order_status = 'completed' AND NOT coalesce(total_amount > 0, false)), false FROM order_feed
    UNION ALL SELECT 'order_items', 'quantity_positive', count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)), false FROM order_line_feed
    UNION ALL SELECT 'order_items', 'unit_price_positive', count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)), false FROM order_line_feed
    UNION ALL SELECT dataset, rule, count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)), true
              FROM x JOIN q USING (dataset, rule) GROUP BY 1, 2
),
w AS (SELECT *, informational OR failed_rows = 0 AS passed FROM r)
SELECT dataset, rule, failed_rows, passed,
       CASE WHEN NOT passed AND n <= 5 THEN n END AS worst_rank
FROM (SELECT *, row_number() OVER (ORDER BY passed, failed_rows DESC, dataset, rule) AS n FROM w)
