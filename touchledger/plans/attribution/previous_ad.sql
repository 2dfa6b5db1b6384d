-- uses: filter_attributed_sessions
SELECT root_session_id, user_id, ad_attribution_id, created_at_pt, lag(ad_attribution_id) OVER timeline AS prev_ad_id
FROM (SELECT DISTINCT * FROM filter_attributed_sessions WHERE root_session_id IN (SELECT id FROM interaction_logs))
WINDOW timeline AS (PARTITION BY user_id ORDER BY created_at_pt, root_session_id)
