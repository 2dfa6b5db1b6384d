-- uses: campaign_params
SELECT date_trunc('hour', created_at_pt) AS hour_start, utm_source, utm_campaign, count(*) AS hits,
       count(*) FILTER (fbclid NOT IN ('', '0')) AS with_click_id, count(user_id) AS signed_in
FROM interaction_logs JOIN campaign_params USING (id)
WHERE created_at_pt IS NOT NULL AND coalesce(utm_source, utm_campaign) IS NOT NULL
GROUP BY ALL
