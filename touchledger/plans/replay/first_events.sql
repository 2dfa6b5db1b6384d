-- uses: web_events, offline_events
-- Each order's first event at each of the two destinations.
SELECT DISTINCT ON (namespace, order_id) *
FROM (
    SELECT '123456' AS namespace, row_seq, event_id, event_time, custom_data.*, 7 AS days FROM web_events
    UNION ALL
    SELECT '789', row_seq, event_id, event_time, currency, value, order_id, 62 FROM offline_events
)
ORDER BY row_seq
