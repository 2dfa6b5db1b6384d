-- uses: classify_responses, reply_members
WITH reasons AS (
    SELECT run_id, failure_kind, status, error_code,
           coalesce(transport_error, error_message, if(e.type = 'VARCHAR', e.value ->> '$', NULL)) AS reason,
           count(*) AS failed_batches, sum(r.n_events)::BIGINT AS failed_events, min(r.batch_id) AS first_batch_id,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM batch_replies r JOIN classify_responses c ON c.batch_id = r.batch_id AND outcome = 'failed'
    LEFT JOIN reply_members e ON e.batch_id = r.batch_id AND e.key = 'error'
    GROUP BY ALL
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY failed_events DESC, first_batch_id))::INT AS place,
       * EXCLUDE (run_id)
FROM reasons
