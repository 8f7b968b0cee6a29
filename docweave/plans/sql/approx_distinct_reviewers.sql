-- Reviews and distinct reviewing customers per restaurant.
SELECT restaurant_id, count(*) AS reviews, count(DISTINCT customer_id) AS reviewers
FROM restaurant_review WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
