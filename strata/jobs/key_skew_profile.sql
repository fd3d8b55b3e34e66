WITH c AS (SELECT product_id, count(*) AS row_count FROM order_line_feed GROUP BY product_id)
SELECT product_id, row_count, row_count / (SELECT count(*) FROM order_line_feed) AS share,
       CAST(dense_rank() OVER (ORDER BY row_count DESC) AS INTEGER) AS rank
FROM c
