SELECT basket_id, shipping.city AS ship_city, shipping.postcode AS ship_postcode, shipping.express AS ship_express
FROM basket_feed
