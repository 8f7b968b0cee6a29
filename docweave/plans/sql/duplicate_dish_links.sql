-- Dish and ingredient pairs linked by more than one bridge row.
SELECT dish_id, ingredient_id, count(*) AS links, list(id ORDER BY id) AS bridge_ids
FROM dish_ingredient WHERE dish_id IS NOT NULL AND ingredient_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
