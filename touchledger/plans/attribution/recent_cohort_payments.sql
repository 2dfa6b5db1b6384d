-- uses: join_cohort_payments
SELECT md5(user_id::VARCHAR || order_id::VARCHAR) AS pk_user_orders, *
FROM (SELECT DISTINCT user_id, email, order_id, payment_created_at_pt AS payment_date FROM join_cohort_payments)
