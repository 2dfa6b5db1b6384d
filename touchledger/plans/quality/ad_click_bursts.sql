-- uses: join_session_logs
WITH clicks AS (
    SELECT *,
           count(*) OVER (PARTITION BY ip_address ORDER BY created_at_pt RANGE INTERVAL 600 SECOND PRECEDING) AS burst
    FROM join_session_logs WHERE ad_attribution_id IS NOT NULL AND created_at_pt IS NOT NULL AND ip_address != ''
)
SELECT ip_address, max(burst) AS peak_clicks, first(created_at_pt ORDER BY burst DESC, created_at_pt) AS peak_at,
       count(*) AS n_clicks, count(DISTINCT ad_attribution_id) AS ads, count(DISTINCT user_id) AS users
FROM clicks GROUP BY ip_address HAVING max(burst) >= 5
