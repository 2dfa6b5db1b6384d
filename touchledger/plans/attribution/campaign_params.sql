-- uses: link_parameters
WITH tags AS (
    SELECT id, parameters IS NOT NULL AS parsed,
           parameters ->> 'fbclid' AS fbclid, parameters ->> 'utm_source' AS utm_source,
           parameters ->> 'utm_medium' AS utm_medium, parameters ->> 'utm_campaign' AS utm_campaign,
           parameters ->> 'utm_content' AS utm_content, parameters ->> 'utm_term' AS utm_term,
           parameters ->> 'ad_id' AS ad_id, parameters ->> 'ad_channel' AS ad_channel
    FROM interaction_logs LEFT JOIN link_parameters USING (id)
)
SELECT *, coalesce(ad_id, utm_content, utm_campaign) AS derived_attribution_id FROM tags
