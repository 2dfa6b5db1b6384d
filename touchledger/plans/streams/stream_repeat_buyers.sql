WITH placed AS (
    SELECT user_id, root_session_id, order_id, min(created_at_pt) AS placed_at
    FROM guest_payments WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
), visits AS (
    SELECT user_id, root_session_id, count(*) AS n_orders, list(placed_at ORDER BY placed_at NULLS LAST)[2] AS second_at
    FROM placed GROUP BY ALL HAVING count(*) > 1
)
SELECT user_id, count(*) AS qualifying_sessions, max(n_orders) AS most_orders, min(second_at) AS qualified_at
FROM visits GROUP BY user_id
