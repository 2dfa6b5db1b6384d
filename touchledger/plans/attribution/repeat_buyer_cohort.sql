SELECT user_id, root_session_id, count(order_id) AS orders
FROM (SELECT DISTINCT user_id, root_session_id, order_id FROM guest_payments)
GROUP BY ALL
HAVING count(order_id) > 1
