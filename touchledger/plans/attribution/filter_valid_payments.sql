SELECT * FROM payments WHERE is_test_flag = 0 AND payment_status_inclusion_flag = 1
