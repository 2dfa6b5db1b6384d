-- uses: campaign_params
SELECT id AS root_session_id, * EXCLUDE (id, derived_attribution_id)
FROM campaign_params SEMI JOIN session_starts ON id = session_starts.root_session_id
