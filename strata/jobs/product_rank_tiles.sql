-- uses: staged
SELECT product_id, category, price,
       CAST(row_number() OVER (PARTITION BY category ORDER BY price DESC, product_id) AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY category ORDER BY price DESC) AS INTEGER) AS price_rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY price DESC) AS INTEGER) AS dense,
       CAST(ntile(4) OVER (PARTITION BY category ORDER BY price DESC, product_id) AS INTEGER) AS quartile,
       percent_rank() OVER (PARTITION BY category ORDER BY price DESC) AS pct_rank,
       cume_dist() OVER (PARTITION BY category ORDER BY price DESC) AS cume
FROM stg_products
