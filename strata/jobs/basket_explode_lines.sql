SELECT basket_id, CAST(pos - 1 AS INTEGER) AS position, products[pos] AS product, prices[pos] AS price,
       quantities[pos] AS quantity
FROM (SELECT *, generate_subscripts(products, 1) AS pos FROM basket_feed WHERE len(products) > 0)
