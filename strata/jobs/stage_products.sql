-- uses: staged
SELECT product_id, product_name, category, price, cost FROM stg_products
