-- uses: staged
WITH per AS (
    SELECT p.category, d.customer_id, CAST(round(sum(d.line_rev), 2) AS DECIMAL(15,2)) AS revenue
    FROM stg_done_lines d JOIN stg_products p USING (product_id) GROUP BY p.category, d.customer_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, customer_id) AS pos FROM per)
SELECT category, CAST(pos AS INTEGER) AS position, customer_id, revenue FROM r WHERE pos <= 5
