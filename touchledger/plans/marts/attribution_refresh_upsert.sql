-- uses: filter_platform, filter_attributed_sessions
WITH refreshes(as_of) AS (
    VALUES (TIMESTAMP '2024-01-23'), (TIMESTAMP '2024-01-26'), (TIMESTAMP '2024-01-29')
), starts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM filter_attributed_sessions) JOIN refreshes ON loaded_at < as_of
    WHERE root_session_id IN (SELECT id FROM interaction_logs)
    QUALIFY ad_attribution_id IS DISTINCT FROM
            lag(ad_attribution_id) OVER (PARTITION BY as_of, user_id ORDER BY created_at_pt, root_session_id)
), paid AS (
    SELECT DISTINCT as_of, payment_id, user_id, order_id, payment_created_at_pt AS payment_date, amount
    FROM filter_platform JOIN refreshes ON loaded_at < as_of
    WHERE payment_date >= as_of - INTERVAL 7 DAY AND payment_date < as_of
), credits AS (
    SELECT DISTINCT ON (p.as_of, payment_id) p.*, root_session_id, ad_attribution_id
    FROM paid p LEFT JOIN starts s ON s.as_of = p.as_of AND s.user_id = p.user_id AND created_at_pt <= payment_date
    ORDER BY created_at_pt DESC, root_session_id DESC
)
SELECT payment_id, user_id, order_id, payment_date, amount,
       last(root_session_id ORDER BY as_of) AS root_session_id,
       last(ad_attribution_id ORDER BY as_of) AS ad_attribution_id,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of, count(DISTINCT [credits.root_session_id]) > 1 AS revised
FROM credits GROUP BY ALL
