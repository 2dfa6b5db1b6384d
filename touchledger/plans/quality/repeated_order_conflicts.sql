-- uses: offline_events
SELECT event_id, order_id, count(*) AS copies, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
       list_where(
           ['value', 'currency', 'event_time', 'em', 'ph', 'zp'],
           [count(DISTINCT value) > 1, count(DISTINCT currency) > 1, count(DISTINCT event_time) > 1,
            count(DISTINCT [match_keys.em]) > 1, count(DISTINCT [match_keys.ph]) > 1,
            count(DISTINCT [match_keys.zp]) > 1]
       ) AS conflicts
FROM offline_events GROUP BY ALL HAVING count(*) > 1
