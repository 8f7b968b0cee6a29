-- Reviews per dish, rated reviews (rating >= 0), their mean and the serving restaurant's name.
SELECT d.id, d.restaurant_id, (SELECT r.name FROM restaurant_info r WHERE r.id = d.restaurant_id) AS restaurant_name,
       count(v.id) AS reviews, count(CASE WHEN v.rating >= 0 THEN 1 END) AS rated,
       avg(CASE WHEN v.rating >= 0 THEN v.rating END)::DOUBLE AS mean_rating
FROM dish d LEFT JOIN reviews_dish v ON v.dish_id = d.id
GROUP BY d.id, d.restaurant_id
