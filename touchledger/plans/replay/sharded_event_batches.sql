-- uses: offline_events
WITH placed AS (
    SELECT row_seq, event_id, ('0x' || event_id[1])::INT AS shard,
           row_number() OVER (PARTITION BY event_id[1] ORDER BY row_seq) - 1 AS place
    FROM offline_events
)
SELECT row_seq, event_id, shard, place // 400 + 1 AS batch_no, (place % 400 + 1)::INT AS slot FROM placed
