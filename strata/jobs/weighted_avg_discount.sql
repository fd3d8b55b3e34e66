-- uses: staged
WITH l AS (SELECT d.*, p.category FROM stg_done_lines d JOIN stg_products p USING (product_id))
SELECT category,
       CASE WHEN sum(quantity) <> 0 THEN CAST(sum(discount_percent * quantity) AS DOUBLE) / sum(quantity) END AS weighted_discount,
       avg(CAST(discount_percent AS DOUBLE)) AS plain_discount
FROM l GROUP BY category
