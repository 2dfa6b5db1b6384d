-- uses: offline_events
-- reads credited_purchases as raw_purchases
SELECT * EXCLUDE (row_seq) FROM offline_events
