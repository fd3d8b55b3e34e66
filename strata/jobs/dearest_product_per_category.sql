-- uses: staged
SELECT category, product_id, product_name, price FROM stg_products p
WHERE price = (SELECT max(price) FROM stg_products q WHERE q.category = p.category)
