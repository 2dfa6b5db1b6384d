-- uses: replay_offline_from_sql
SELECT batch_no, count(*) AS n_events, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, outcome,
       if(batch_no <= count(*) OVER () // 2, 1, 2) AS start_no, 1::BIGINT AS posts
FROM replay_offline_from_sql GROUP BY batch_no, outcome
