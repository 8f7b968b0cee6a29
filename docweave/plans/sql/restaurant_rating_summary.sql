-- Reviews per restaurant, rated reviews (rating 0..10) and their mean.
SELECT r.id, r.name, count(v.id) AS reviews,
       count(CASE WHEN v.rating BETWEEN 0 AND 10 THEN 1 END) AS rated,
       avg(CASE WHEN v.rating BETWEEN 0 AND 10 THEN v.rating END)::DOUBLE AS mean_rating
FROM restaurant_info r LEFT JOIN restaurant_review v ON v.restaurant_id = r.id
GROUP BY r.id, r.name
