-- uses: offline_events
SELECT em, last(ph ORDER BY event_time, row_seq) FILTER (ph IS NOT NULL) AS ph,
       last(zp ORDER BY event_time, row_seq) FILTER (zp IS NOT NULL) AS zp, count(*) AS orders,
       sum(if(currency = 'USD', value, 0)) AS usd_value, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM (SELECT DISTINCT ON (order_id) *, match_keys.* FROM offline_events ORDER BY row_seq)
WHERE em IS NOT NULL GROUP BY em
