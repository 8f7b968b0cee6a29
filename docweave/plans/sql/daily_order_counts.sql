-- Orders, supply orders and amount per order date and restaurant.
SELECT order_date, restaurant_id, count(*) AS orders, count(CASE WHEN supply_order THEN 1 END) AS supply_orders,
       sum(total_amount)::BIGINT AS amount
FROM food_order GROUP BY 1, 2
