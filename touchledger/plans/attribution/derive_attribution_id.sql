-- uses: campaign_params
SELECT DISTINCT root_session_id, ad_attribution_id, derived_attribution_id
FROM session_starts JOIN campaign_params ON id = root_session_id
