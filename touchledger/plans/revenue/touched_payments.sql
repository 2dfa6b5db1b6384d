-- uses: attribute_all_payments
SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM attribute_all_payments WHERE root_session_id IS NOT NULL
