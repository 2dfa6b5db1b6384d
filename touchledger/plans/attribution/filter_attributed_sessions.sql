SELECT * FROM session_starts WHERE user_id IS NOT NULL AND ad_attribution_id IS NOT NULL AND created_at_pt IS NOT NULL
