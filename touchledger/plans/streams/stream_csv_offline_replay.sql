-- uses: csv_purchases, offline_events
-- reads csv_purchases as raw_purchases
SELECT file_id, count(*) AS processed, count(event_id) AS sent, processed - sent AS skipped,
       (sent + 399) // 400 AS batches, count(DISTINCT event_id) AS orders
FROM csv_purchases LEFT JOIN offline_events USING (row_seq) GROUP BY file_id
