-- uses: first_events, order_attempts
SELECT namespace, order_id, row_seq, event_id, event_time, value, attempts AS failed_batches,
       (row_number() OVER (PARTITION BY namespace ORDER BY row_seq) + 399) // 400 AS batch_no
FROM first_events JOIN order_attempts USING (namespace, order_id)
WHERE accepted = 0
