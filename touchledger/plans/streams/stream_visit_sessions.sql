-- uses: campaign_params
WITH requests AS (
    SELECT id, guest_id, created_at_pt, derived_attribution_id AS ad,
           created_at_pt > lag(created_at_pt) OVER (PARTITION BY guest_id ORDER BY created_at_pt, id)
                           + INTERVAL 30 MINUTE AS after_gap
    FROM interaction_logs JOIN campaign_params USING (id) WHERE created_at_pt IS NOT NULL AND guest_id != ''
)
SELECT first(id ORDER BY created_at_pt, id) AS landing_id, guest_id, min(created_at_pt) AS started_at,
       max(created_at_pt) AS ended_at, count(*) AS hits,
       first(ad ORDER BY created_at_pt, id) FILTER (ad IS NOT NULL) AS ad
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY guest_id ORDER BY created_at_pt, id) AS visit_no
      FROM requests)
GROUP BY guest_id, visit_no
