-- Delivery delay per restaurant, impossible and missing delivery dates.
SELECT restaurant_id,
       count(CASE WHEN order_date IS NOT NULL AND delivery_date IS NOT NULL THEN 1 END) AS delivered,
       avg(CASE WHEN delivery_date >= order_date THEN delivery_date - order_date END)::DOUBLE AS mean_days,
       max(CASE WHEN delivery_date >= order_date THEN delivery_date - order_date END)::INT AS max_days,
       count(CASE WHEN delivery_date < order_date THEN 1 END) AS before_order,
       count(CASE WHEN delivery_date IS NULL THEN 1 END) AS undelivered
FROM food_order WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
