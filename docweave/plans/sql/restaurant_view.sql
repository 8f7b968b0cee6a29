-- Each restaurant with its reviews, dishes, branch address and services.
SELECT r.id, r.name, r.phone, r.email, r.cuisine_type, r.price_range, r.vat_code,
       (SELECT list({'id': v.id, 'restaurant_id': v.restaurant_id, 'customer_id': v.customer_id,
                     'rating': v.rating, 'description': v.description} ORDER BY v.id)
          FROM restaurant_review v WHERE v.restaurant_id = r.id) AS reviews,
       (SELECT list({'id': d.id, 'name': d.name, 'price': d.price, 'currency': d.currency,
                     'category': d.category, 'description': d.description} ORDER BY d.id)
          FROM dish d WHERE d.restaurant_id = r.id) AS served_dishes,
       (SELECT list({'restaurant_id': a.restaurant_id, 'street': a.street, 'address_number': a.address_number,
                     'zip_code': a.zip_code, 'city': a.city, 'province': a.province, 'country': a.country})
          FROM restaurant_address a WHERE a.restaurant_id = r.id) AS branches,
       (SELECT list({'take_away': s.take_away, 'delivery': s.delivery, 'dine_in': s.dine_in,
                     'parking_lots': s.parking_lots, 'accessible': s.accessible,
                     'children_area': s.children_area, 'children_food': s.children_food})
          FROM restaurant_service s WHERE s.restaurant_id = r.id) AS services
FROM restaurant_info r
