-- uses: read_purchase_csv
SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_seq, * FROM read_purchase_csv
