-- uses: csv_records, csv_purchases, offline_events
-- reads csv_purchases as raw_purchases
WITH files AS (
    SELECT file_id, count(*) FILTER (record_no > 0) AS n_records,
           count(*) FILTER (len(cells) < len(header)) AS short_records,
           count(*) FILTER (len(cells) > len(header)) AS long_records,
           count(event_id) AS sendable, coalesce(any_value(header), []) AS names
    FROM purchase_files
    LEFT JOIN csv_records USING (file_id)
    LEFT JOIN csv_purchases USING (file_id, record_no)
    LEFT JOIN offline_events USING (row_seq)
    GROUP BY file_id
)
SELECT * EXCLUDE (names),
       [pair[1] FOR pair IN [['order_id', 'id'], ['value', 'amount'], ['event_time', 'created_at']]
        IF NOT list_has_any(names, pair)] AS missing_required,
       list_sort([name FOR name IN list_distinct(names) IF name NOT IN (
           'order_id', 'id', 'value', 'amount', 'event_time', 'created_at', 'email', 'phone', 'zip', 'zipcode',
           'currency', 'ip', 'ip_address', 'user_agent', 'event_source_url', 'source_url', 'fbc', 'fbp', 'fbclid',
           'utm_source'
       )]) AS unknown_columns
FROM files
