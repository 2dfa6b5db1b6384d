-- uses: previous_ad
WITH numbered AS (
    SELECT *, count(*) FILTER (prev_ad_id IS DISTINCT FROM ad_attribution_id)
              OVER (PARTITION BY user_id ORDER BY created_at_pt, root_session_id) AS run_no
    FROM previous_ad
), runs AS (
    SELECT user_id, run_no, ad_attribution_id, min(created_at_pt) AS touch_start, count(*) AS sessions,
           first(root_session_id ORDER BY created_at_pt, root_session_id) AS root_session_id
    FROM numbered GROUP BY ALL
)
SELECT root_session_id, user_id, ad_attribution_id, lag(ad_attribution_id) OVER timeline AS prev_ad_id, touch_start,
       lead(touch_start, 1, TIMESTAMP '2100-10-24') OVER timeline AS touch_end, sessions
FROM runs
WINDOW timeline AS (PARTITION BY user_id ORDER BY run_no)
