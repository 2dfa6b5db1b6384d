-- uses: replay_offline_from_sql
SELECT batch_no, count(*) AS n_events, list(order_id ORDER BY row_seq) AS order_ids, outcome,
       CASE batch_no % 10 WHEN 2 THEN 'http' WHEN 7 THEN 'api' END AS failure_kind
FROM replay_offline_from_sql GROUP BY ALL
