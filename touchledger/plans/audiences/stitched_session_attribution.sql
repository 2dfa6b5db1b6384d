-- uses: stitch_guest_sessions, join_session_logs, attribute_all_payments
WITH clicks AS (
    SELECT root_session_id, coalesce(user_id, stitched_user_id) AS buyer, s.ad_attribution_id AS ad, created_at_pt
    FROM join_session_logs s LEFT JOIN stitch_guest_sessions USING (root_session_id)
), starts AS (
    SELECT * FROM clicks WHERE buyer IS NOT NULL AND ad IS NOT NULL AND created_at_pt IS NOT NULL
    QUALIFY ad IS DISTINCT FROM lag(ad) OVER (PARTITION BY buyer ORDER BY created_at_pt, root_session_id)
), spans AS (
    SELECT *, lead(created_at_pt, 1, TIMESTAMP '2100-10-24')
              OVER (PARTITION BY buyer ORDER BY created_at_pt, root_session_id) AS ends
    FROM starts
)
SELECT payment_id, user_id, s.root_session_id, ad AS ad_attribution_id, CASE
           WHEN ad IS NULL THEN 'none'
           WHEN p.root_session_id IS NULL THEN 'gained'
           WHEN ad = p.ad_attribution_id THEN 'same'
           ELSE 'moved'
       END AS effect
FROM attribute_all_payments p
LEFT JOIN spans s ON buyer = user_id AND created_at_pt <= payment_date AND payment_date < ends
