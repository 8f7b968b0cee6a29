-- Each dish with its ingredients (one per bridge row, bridge id first), its restaurant and its reviews.
SELECT d.id, d.name, d.price, d.currency, d.category, d.description,
       (SELECT list({'id': b.id, 'name': i.name, 'description': i.description, 'carbs': i.carbs,
                     'fats': i.fats, 'fibers': i.fibers, 'proteins': i.proteins, 'salt': i.salt,
                     'calories': i.calories} ORDER BY b.id)
          FROM dish_ingredient b LEFT JOIN ingredient i ON i.id = b.ingredient_id
         WHERE b.dish_id = d.id) AS ingredients,
       (SELECT list({'id': r.id, 'name': r.name, 'email': r.email, 'phone': r.phone,
                     'cuisine_type': r.cuisine_type, 'price_range': r.price_range, 'vat_code': r.vat_code})
          FROM restaurant_info r WHERE r.id = d.restaurant_id) AS served_in,
       (SELECT list({'id': v.id, 'customer_id': v.customer_id, 'rating': v.rating,
                     'description': v.description} ORDER BY v.id)
          FROM reviews_dish v WHERE v.dish_id = d.id) AS reviews
FROM dish d
