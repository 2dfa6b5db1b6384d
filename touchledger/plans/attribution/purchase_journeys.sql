-- uses: touch_intervals, attribute_all_payments, campaign_params
WITH conversions AS (
    SELECT DISTINCT ON (user_id, payment_date) user_id, payment_id, payment_date, amount
    FROM attribute_all_payments WHERE amount > 0 ORDER BY payment_id
)
SELECT root_session_id, t.user_id, ad_attribution_id, touch_start,
       coalesce(ad_channel, '(none)') AS ad_channel, coalesce(utm_campaign, '(none)') AS utm_campaign,
       payment_id, payment_date, amount,
       row_number() OVER (PARTITION BY t.user_id, payment_id ORDER BY touch_start, root_session_id) AS step_no,
       count(*) OVER (PARTITION BY t.user_id, payment_id) AS n_steps
FROM touch_intervals t
JOIN campaign_params ON id = root_session_id
ASOF LEFT JOIN conversions c ON c.user_id = t.user_id AND touch_start <= payment_date
