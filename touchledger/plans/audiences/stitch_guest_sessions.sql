WITH sign_ins AS (
    SELECT DISTINCT ON (guest_id, created_at_pt) * FROM session_starts
    WHERE user_id IS NOT NULL AND created_at_pt IS NOT NULL AND guest_id != '' ORDER BY root_session_id
)
SELECT g.root_session_id, g.guest_id, g.ad_attribution_id, coalesce(later.user_id, earlier.user_id) AS stitched_user_id,
       coalesce(later.root_session_id, earlier.root_session_id) AS via_session_id,
       CASE WHEN later.user_id IS NOT NULL THEN 'next' WHEN earlier.user_id IS NOT NULL THEN 'previous' ELSE 'none' END
           AS basis
FROM (SELECT DISTINCT * FROM session_starts WHERE user_id IS NULL) g
ASOF LEFT JOIN sign_ins later ON later.guest_id = g.guest_id AND g.created_at_pt <= later.created_at_pt
ASOF LEFT JOIN sign_ins earlier ON earlier.guest_id = g.guest_id AND g.created_at_pt > earlier.created_at_pt
