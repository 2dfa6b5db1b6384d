-- uses: attribute_all_payments, campaign_params
WITH starts AS (
    SELECT root_session_id, user_id, created_at_pt, derived_attribution_id AS ad
    FROM (SELECT DISTINCT * FROM session_starts) JOIN campaign_params ON id = root_session_id
    WHERE user_id IS NOT NULL AND created_at_pt IS NOT NULL AND derived_attribution_id IS NOT NULL
    QUALIFY ad IS DISTINCT FROM lag(ad) OVER (PARTITION BY user_id ORDER BY created_at_pt, root_session_id)
), spans AS (
    SELECT *, lead(created_at_pt, 1, TIMESTAMP '2100-10-24')
              OVER (PARTITION BY user_id ORDER BY created_at_pt, root_session_id) AS ends
    FROM starts
)
SELECT payment_id, ad_attribution_id AS stored_ad, p.root_session_id AS stored_session_id, ad AS derived_ad,
       s.root_session_id AS derived_session_id, ad IS NOT DISTINCT FROM ad_attribution_id AS same_ad
FROM attribute_all_payments p
LEFT JOIN spans s ON s.user_id = p.user_id AND created_at_pt <= payment_date AND payment_date < ends
