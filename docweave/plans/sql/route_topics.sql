-- Records of the twelve declared tables, each once.
SELECT DISTINCT split_part(topic, '.', 3) AS "table", partition, "offset", value IS NULL AS is_tombstone
FROM change_feed
WHERE topic IN ('postgres.public.restaurant_info', 'postgres.public.restaurant_service',
  'postgres.public.restaurant_address', 'postgres.public.customer', 'postgres.public.customer_address',
  'postgres.public.dish', 'postgres.public.ingredient', 'postgres.public.dish_ingredient',
  'postgres.public.reviews_dish', 'postgres.public.restaurant_review', 'postgres.public.order',
  'postgres.public.payment_method')
