WITH f AS (
    SELECT coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
                    AND order_status IS NOT NULL AND total_amount IS NOT NULL
                    AND total_amount >= 0 AND total_amount <= 100000
                    AND order_status IN ('completed', 'pending', 'cancelled', 'returned')
                    AND order_date >= DATE '2024-01-01' AND order_date <= DATE '2026-01-01', false) AS ok
    FROM order_feed
),
s AS (
    SELECT count(*) AS total_rows, count(*) FILTER (WHERE ok) AS passing_rows FROM f
),
g AS (
    SELECT *, CASE WHEN total_rows > 0 THEN
              CAST(((CAST(passing_rows AS HUGEINT) * 20000 + total_rows) // (2 * total_rows))::DECIMAL(18,0) * 0.01 AS DECIMAL(5,2)) END AS score
    FROM s
)
SELECT total_rows, passing_rows, score,
       CASE WHEN score >= 95 THEN 'A+' WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B' WHEN score >= 70 THEN 'C'
            WHEN score >= 60 THEN 'D' WHEN score IS NOT NULL THEN 'F' END AS grade
FROM g
