-- uses: join_touch_asof, campaign_params
SELECT DISTINCT t.* EXCLUDE (root_session_id, ad_attribution_id, touch_start), touch_start AS first_interaction_at_pt,
       ip_address, server_name, url AS event_source_url, c.* EXCLUDE (id, parsed, derived_attribution_id)
FROM join_touch_asof t
JOIN interaction_logs l ON l.id = root_session_id
JOIN campaign_params c ON c.id = root_session_id
