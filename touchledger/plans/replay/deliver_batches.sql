-- uses: replay_offline
SELECT batch_no, n_events, if(failure_kind = 'http', 500, 200) AS status,
       CASE failure_kind
           WHEN 'http' THEN ''
           WHEN 'api' THEN '{"error": {"message": "Refused in a dry run", "code": 100}}'
           ELSE '{}'
       END AS body,
       NULL::VARCHAR AS transport_error
FROM replay_offline
