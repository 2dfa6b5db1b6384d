-- uses: filter_platform, touch_intervals, campaign_params
WITH paid AS (
    SELECT DISTINCT payment_id, user_id, order_id, payment_created_at_pt AS payment_date, amount
    FROM filter_platform WHERE payment_created_at_pt IS NOT NULL
)
SELECT p.*, root_session_id, ad_attribution_id, touch_start, ad_channel, utm_source, utm_campaign, fbclid,
       (epoch_us(payment_date) - epoch_us(touch_start)) // 1000000 AS lag_seconds
FROM paid p
LEFT JOIN touch_intervals t ON t.user_id = p.user_id AND touch_start <= payment_date AND payment_date < touch_end
LEFT JOIN campaign_params ON id = root_session_id
