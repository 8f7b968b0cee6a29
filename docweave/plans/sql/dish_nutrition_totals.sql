-- Nutrient sums per dish over bridge rows that reach a known ingredient.
SELECT d.id, count(b.id) AS links, count(i.id) AS known,
       sum(i.carbs)::BIGINT AS carbs, sum(i.proteins)::BIGINT AS proteins, sum(i.fats)::BIGINT AS fats,
       sum(i.fibers)::BIGINT AS fibers, sum(i.salt)::BIGINT AS salt, sum(i.calories)::BIGINT AS calories
FROM dish d LEFT JOIN dish_ingredient b ON b.dish_id = d.id LEFT JOIN ingredient i ON i.id = b.ingredient_id
GROUP BY d.id
