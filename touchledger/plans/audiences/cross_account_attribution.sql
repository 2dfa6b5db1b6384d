-- uses: identity_clusters, previous_ad, attribute_all_payments
-- reads account_identifiers as raw_purchases
WITH starts AS (
    SELECT * FROM previous_ad JOIN identity_clusters USING (user_id)
    QUALIFY ad_attribution_id IS DISTINCT FROM
            lag(ad_attribution_id) OVER (PARTITION BY cluster_id ORDER BY created_at_pt, root_session_id)
), spans AS (
    SELECT *, lead(created_at_pt, 1, TIMESTAMP '2100-10-24')
              OVER (PARTITION BY cluster_id ORDER BY created_at_pt, root_session_id) AS ends
    FROM starts
)
SELECT payment_id, p.user_id, c.cluster_id, s.root_session_id, s.ad_attribution_id, s.user_id AS touch_user_id, CASE
           WHEN s.root_session_id IS NULL THEN 'none'
           WHEN p.root_session_id IS NULL THEN 'gained'
           WHEN s.ad_attribution_id = p.ad_attribution_id THEN 'same'
           ELSE 'moved'
       END AS effect
FROM attribute_all_payments p
JOIN identity_clusters c USING (user_id)
LEFT JOIN spans s ON s.cluster_id = c.cluster_id AND created_at_pt <= payment_date AND payment_date < ends
