-- uses: web_events, offline_events
WITH identities AS (
    SELECT 'web7d' AS mode, event_id, to_json(user_data) AS identity FROM web_events
    UNION ALL
    SELECT 'offline62d', event_id, to_json(match_keys) FROM offline_events
), named AS (
    SELECT *,
           array_to_string([name FOR name IN json_keys(identity) IF json_type(identity, name) != 'NULL'], '+') AS names
    FROM identities
)
SELECT mode, coalesce(nullif(names, ''), 'none') AS key_set, count(*) AS n_events, count(DISTINCT event_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY mode) AS share
FROM named GROUP BY mode, names
