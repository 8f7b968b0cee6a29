-- Delivering restaurants in restaurant 1's city (trimmed, any case).
SELECT r.id, r.name, a.city, s.parking_lots
FROM restaurant_info r
JOIN restaurant_address a ON a.restaurant_id = r.id
JOIN restaurant_service s ON s.restaurant_id = r.id
WHERE lower(trim(a.city)) = (SELECT lower(trim(city)) FROM restaurant_address WHERE restaurant_id = 1)
  AND s.delivery
