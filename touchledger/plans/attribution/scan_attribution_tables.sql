SELECT 'payments' AS table_name, count(*) AS n_rows FROM payments
UNION ALL SELECT 'guest_payments', count(*) FROM guest_payments
UNION ALL SELECT 'session_starts', count(*) FROM session_starts
UNION ALL SELECT 'interaction_logs', count(*) FROM interaction_logs
UNION ALL SELECT 'order_line', count(*) FROM order_line
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'dim_user_geolocation', count(*) FROM dim_user_geolocation
