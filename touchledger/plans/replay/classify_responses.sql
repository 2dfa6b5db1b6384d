-- uses: reply_members
WITH kinds AS (
    SELECT r.batch_id, n_events, if(e.type = 'OBJECT', e.value, NULL) AS error, CASE
               WHEN transport_error IS NOT NULL OR status IS NULL THEN 'transport'
               WHEN status >= 400 THEN 'http'
               WHEN e.type != 'NULL' THEN 'api'
           END AS failure_kind
    FROM batch_replies r LEFT JOIN reply_members e ON e.batch_id = r.batch_id AND e.key = 'error'
)
SELECT batch_id, n_events, if(failure_kind IS NULL, 'sent', 'failed') AS outcome, failure_kind,
       if(json_type(error, 'code') LIKE '%BIGINT', TRY_CAST(error ->> 'code' AS BIGINT), NULL) AS error_code,
       if(json_type(error, 'message') = 'VARCHAR', error ->> 'message', NULL) AS error_message
FROM kinds
