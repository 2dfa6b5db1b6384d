SELECT DISTINCT root_session_id, s.user_id, ad_attribution_id, s.created_at_pt,
       ip_address, server_name, url, query_parameters
FROM session_starts s JOIN interaction_logs ON id = root_session_id
