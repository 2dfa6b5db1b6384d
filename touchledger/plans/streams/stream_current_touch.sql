-- uses: touch_intervals, previous_ad
SELECT DISTINCT ON (user_id) user_id, ad_attribution_id, root_session_id, touch_start, sessions, last_seen_at
FROM touch_intervals
JOIN (SELECT user_id, max(created_at_pt) AS last_seen_at FROM previous_ad GROUP BY ALL) USING (user_id)
ORDER BY touch_start DESC, root_session_id DESC
