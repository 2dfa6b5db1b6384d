-- uses: touch_intervals, touched_payments, repeat_buyer_cohort
SELECT ad_attribution_id, count(*) AS touches, count(DISTINCT user_id) AS users, count(earned) AS converted_touches,
       count(DISTINCT user_id) FILTER (earned > 0) AS buyers,
       count(DISTINCT user_id)
           FILTER (earned > 0 AND user_id IN (SELECT user_id FROM repeat_buyer_cohort)) AS repeat_buyers,
       coalesce(sum(earned), 0)::DECIMAL(28, 2) AS revenue, count(earned) / count(*) AS conversion_rate
FROM touch_intervals
LEFT JOIN (SELECT root_session_id, sum(amount) AS earned FROM touched_payments WHERE amount > 0 GROUP BY ALL)
    USING (root_session_id)
GROUP BY ad_attribution_id
