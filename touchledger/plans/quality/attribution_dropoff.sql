-- uses: repeat_buyer_cohort, attribute_all_payments
WITH staged AS (
    SELECT DISTINCT payment_id, user_id, amount, CASE
               WHEN is_test_flag IS DISTINCT FROM 0 THEN 'test'
               WHEN payment_status_inclusion_flag IS DISTINCT FROM 1 THEN 'status'
               WHEN platform IS DISTINCT FROM 'Laravel' THEN 'platform'
               WHEN (payment_created_at_pt::DATE BETWEEN '2024-01-22' AND '2024-01-28') IS NOT TRUE THEN 'window'
               WHEN (user_id IN (SELECT user_id FROM repeat_buyer_cohort)) IS NOT TRUE THEN 'cohort'
               WHEN payment_id IN (SELECT payment_id FROM attribute_all_payments WHERE touch_start IS NULL)
               THEN 'no_touch'
               ELSE 'attributed'
           END AS stage
    FROM payments
)
SELECT stage, count(payment_id) AS n_payments, count(DISTINCT user_id) AS buyers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT unnest(['test', 'status', 'platform', 'window', 'cohort', 'no_touch', 'attributed']) AS stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
