-- Customers lacking orders, addresses, dish reviews or restaurant reviews.
SELECT * FROM (
  SELECT c.id,
         EXISTS (SELECT 1 FROM food_order o WHERE o.customer_id = c.id) AS has_orders,
         EXISTS (SELECT 1 FROM customer_address a WHERE a.customer_id = c.id) AS has_addresses,
         EXISTS (SELECT 1 FROM reviews_dish v WHERE v.customer_id = c.id) AS has_dish_reviews,
         EXISTS (SELECT 1 FROM restaurant_review v WHERE v.customer_id = c.id) AS has_restaurant_reviews
  FROM customer_info c)
WHERE NOT (has_orders AND has_addresses AND has_dish_reviews AND has_restaurant_reviews)
