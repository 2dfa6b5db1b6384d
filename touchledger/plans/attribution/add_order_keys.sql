SELECT md5(user_id::VARCHAR || order_id::VARCHAR) AS pk_user_orders, payment_id, user_id, order_id FROM payments
