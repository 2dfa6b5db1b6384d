-- uses: replay_web_from_sql, csv_purchases
-- reads csv_purchases as raw_purchases
SELECT file_id, record_no, e.* EXCLUDE (row_seq) FROM replay_web_from_sql e JOIN csv_purchases USING (row_seq)
