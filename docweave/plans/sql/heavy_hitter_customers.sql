-- Customers with at least 1% of all orders that name a customer.
WITH n AS (SELECT count(*) AS total FROM food_order WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS orders, (count(*) / any_value(n.total))::DOUBLE AS share
FROM food_order, n WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 0.01 * any_value(n.total)
