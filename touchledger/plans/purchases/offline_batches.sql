-- uses: offline_events
SELECT *, (row_number() OVER (ORDER BY row_seq) + 399) // 400 AS batch_no FROM offline_events
