-- uses: hash_identifiers
-- reads account_identifiers as raw_purchases
WITH RECURSIVE held AS (
    SELECT user_id, coalesce('e' || em, if(len(list_distinct(regexp_extract_all(phone, '\d'))) > 1, 'p' || ph, NULL))
           AS identifier
    FROM raw_purchases JOIN hash_identifiers USING (row_seq) WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, 'g' || nullif(guest_id, '') FROM session_starts WHERE user_id IS NOT NULL
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY identifier) AS hub FROM held WHERE identifier IS NOT NULL
), links(a, b) AS (
    SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM held
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id)
