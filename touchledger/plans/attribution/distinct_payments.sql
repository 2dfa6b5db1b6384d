-- uses: filter_platform
SELECT DISTINCT user_id, email, order_id, payment_created_at_pt AS payment_date FROM filter_platform
