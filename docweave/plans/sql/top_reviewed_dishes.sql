-- The 100 most reviewed dishes, ties by smaller id.
SELECT (row_number() OVER (ORDER BY reviews DESC, id))::INT AS rank, id, name, reviews, mean_rating
FROM (SELECT d.id, d.name, count(v.id) AS reviews, avg(v.rating)::DOUBLE AS mean_rating
      FROM dish d LEFT JOIN reviews_dish v ON v.dish_id = d.id GROUP BY d.id, d.name)
ORDER BY reviews DESC, id LIMIT 100
