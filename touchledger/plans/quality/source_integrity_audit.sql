WITH paid AS (SELECT * FROM payments WHERE platform = 'Laravel'),
lines AS (SELECT * FROM order_line WHERE platform = 'Laravel'),
accounts AS (SELECT * FROM dim_users WHERE platform = 'Laravel')
SELECT 'session_without_log' AS check_name, count(k) AS checked,
       count(k) FILTER (NOT EXISTS (FROM interaction_logs WHERE id = k)) AS failing
FROM (SELECT DISTINCT root_session_id AS k FROM session_starts)
UNION ALL
SELECT 'checkout_without_session', count(k),
       count(k) FILTER (NOT EXISTS (FROM session_starts WHERE root_session_id = k))
FROM (SELECT DISTINCT root_session_id AS k FROM guest_payments)
UNION ALL
SELECT 'order_without_lines', count(k), count(k) FILTER (NOT EXISTS (FROM lines WHERE order_id = k))
FROM (SELECT DISTINCT order_id AS k FROM paid)
UNION ALL
SELECT 'buyer_without_account', count(k), count(k) FILTER (NOT EXISTS (FROM accounts WHERE user_id = k))
FROM (SELECT DISTINCT user_id AS k FROM paid)
UNION ALL
SELECT 'customer_without_location', count(k),
       count(k) FILTER (NOT EXISTS (FROM dim_user_geolocation WHERE customer_identifier = k))
FROM (SELECT DISTINCT customer_identifier AS k FROM accounts)
UNION ALL
SELECT 'repeated_payment', count(k), count(k) FILTER (n > 1)
FROM (SELECT payment_id AS k, count(*) AS n FROM paid GROUP BY k)
UNION ALL
SELECT 'repeated_account', count(k), count(k) FILTER (n > 1)
FROM (SELECT user_id AS k, count(*) AS n FROM accounts GROUP BY k)
UNION ALL
SELECT 'repeated_location', count(k), count(k) FILTER (n > 1)
FROM (SELECT customer_identifier AS k, count(*) AS n FROM dim_user_geolocation GROUP BY k)
