-- uses: attribute_all_payments
SELECT payment_id, user_id, payment_date, amount, root_session_id, ad_attribution_id, touch_start
FROM attribute_all_payments
