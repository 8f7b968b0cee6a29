-- Reviews of restaurant 1.
SELECT * FROM restaurant_review WHERE restaurant_id = 1
