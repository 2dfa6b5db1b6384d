-- uses: resolve_columns, csv_purchases
-- reads csv_purchases as raw_purchases
SELECT file_id || '.csv' AS file, record_no, r.* EXCLUDE (row_seq)
FROM resolve_columns r JOIN csv_purchases USING (row_seq)
