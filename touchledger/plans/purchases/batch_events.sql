-- uses: offline_batches
SELECT row_seq, event_id, batch_no, (row_number() OVER (PARTITION BY batch_no ORDER BY row_seq))::INT AS slot
FROM offline_batches
