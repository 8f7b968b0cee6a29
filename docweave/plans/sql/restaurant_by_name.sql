-- Restaurants named exactly as restaurant 1, with services and address.
SELECT r.id, r.name, r.email, r.phone, s.delivery, s.take_away, a.city, a.street
FROM restaurant_info r
LEFT JOIN restaurant_service s ON s.restaurant_id = r.id
LEFT JOIN restaurant_address a ON a.restaurant_id = r.id
WHERE r.name = (SELECT name FROM restaurant_info WHERE id = 1)
