-- uses: offline_events, csv_purchases
-- reads csv_purchases as raw_purchases
SELECT file_id, record_no, e.* EXCLUDE (row_seq) FROM offline_events e JOIN csv_purchases USING (row_seq)
