-- Each customer with the array of its orders, ordered by order id; NULL when it has none.
SELECT c.id, c.first_name, c.last_name,
       (SELECT list({'id': o.id, 'name': o.name, 'description': o.description} ORDER BY o.id)
          FROM food_order o WHERE o.customer_id = c.id) AS orders
FROM customer_info c
