-- Each customer with orders, snapshot payment methods, addresses and reviews naming the reviewed item.
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM change_feed
  WHERE topic = 'postgres.public.payment_method' AND value IS NOT NULL
), j AS (
  SELECT "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS js FROM rec
), pm AS (
  SELECT (js->'after'->>'id')::BIGINT AS id, arg_max(js->'after', "offset") AS a FROM j
  WHERE js IS NOT NULL AND js->>'op' = 'r' AND coalesce(json_type(js->'after'), '') = 'OBJECT' GROUP BY 1
)
SELECT c.id, c.first_name, c.last_name,
  (SELECT list({'id': o.id, 'name': o.name, 'description': o.description} ORDER BY o.id)
     FROM food_order o WHERE o.customer_id = c.id) AS orders,
  (SELECT list({'id': p.id, 'name': p.a->>'name'} ORDER BY p.id)
     FROM pm p WHERE (p.a->>'customer_id')::BIGINT = c.id) AS payment_method,
  (SELECT list({'id': a.id, 'street': a.street, 'address_number': a.address_number, 'zip_code': a.zip_code,
                'city': a.city, 'province': a.province, 'country': a.country} ORDER BY a.id)
     FROM customer_address a WHERE a.customer_id = c.id) AS addresses,
  (SELECT list({'id': v.id, 'dish_id': v.dish_id, 'name': d.name, 'rating': v.rating, 'description': v.description} ORDER BY v.id)
     FROM reviews_dish v LEFT JOIN dish d ON d.id = v.dish_id WHERE v.customer_id = c.id) AS dish_review,
  (SELECT list({'id': v.id, 'restaurant_id': v.restaurant_id, 'name': r.name, 'rating': v.rating,
                'description': v.description} ORDER BY v.id)
     FROM restaurant_review v LEFT JOIN restaurant_info r ON r.id = v.restaurant_id WHERE v.customer_id = c.id) AS restaurant_review
FROM customer_info c
