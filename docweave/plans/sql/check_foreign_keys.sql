-- Child rows whose non-NULL foreign key has no parent.
SELECT 'customer_address' AS child_table, 'customer_id' AS "column", id AS child_id, customer_id AS value FROM customer_address WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_info)
UNION ALL SELECT 'food_order', 'customer_id', id, customer_id FROM food_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_info)
UNION ALL SELECT 'reviews_dish', 'customer_id', id, customer_id FROM reviews_dish WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_info)
UNION ALL SELECT 'restaurant_review', 'customer_id', id, customer_id FROM restaurant_review WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_info)
UNION ALL SELECT 'restaurant_service', 'restaurant_id', restaurant_id, restaurant_id FROM restaurant_service WHERE restaurant_id NOT IN (SELECT id FROM restaurant_info)
UNION ALL SELECT 'restaurant_address', 'restaurant_id', restaurant_id, restaurant_id FROM restaurant_address WHERE restaurant_id NOT IN (SELECT id FROM restaurant_info)
UNION ALL SELECT 'dish', 'restaurant_id', id, restaurant_id FROM dish WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurant_info)
UNION ALL SELECT 'restaurant_review', 'restaurant_id', id, restaurant_id FROM restaurant_review WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurant_info)
UNION ALL SELECT 'food_order', 'restaurant_id', id, restaurant_id FROM food_order WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id FROM restaurant_info)
UNION ALL SELECT 'dish_ingredient', 'dish_id', id, dish_id FROM dish_ingredient WHERE dish_id IS NOT NULL AND dish_id NOT IN (SELECT id FROM dish)
UNION ALL SELECT 'reviews_dish', 'dish_id', id, dish_id FROM reviews_dish WHERE dish_id IS NOT NULL AND dish_id NOT IN (SELECT id FROM dish)
UNION ALL SELECT 'dish_ingredient', 'ingredient_id', id, ingredient_id FROM dish_ingredient WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT id FROM ingredient)
