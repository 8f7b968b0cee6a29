-- Orders per existing customer and currency (trimmed, upper case).
SELECT o.customer_id, upper(trim(o.currency)) AS currency, count(*) AS orders,
       coalesce(sum(o.total_amount), 0)::BIGINT AS total, min(o.order_date) AS first_order,
       max(o.order_date) AS last_order
FROM food_order o WHERE o.customer_id IN (SELECT id FROM customer_info)
GROUP BY 1, 2
