-- uses: recent_cohort_payments, touch_intervals
SELECT p.*, root_session_id, ad_attribution_id, touch_start
FROM recent_cohort_payments p JOIN touch_intervals USING (user_id)
WHERE touch_start <= payment_date AND payment_date < touch_end
