-- uses: reply_members, reply_outcomes
WITH listed AS (
    SELECT batch_id, run_id, namespace, json_extract(value, '$[*]') AS entries
    FROM reply_outcomes JOIN reply_members USING (batch_id) WHERE ok AND key = 'messages' AND type = 'ARRAY'
)
SELECT batch_id, message_no::INT AS message_no, run_id, namespace,
       if(json_type(entry, 'message') = 'VARCHAR', entry ->> 'message', NULL) AS message
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS message_no FROM listed)
WHERE (entry ->> 'type') = 'warning'
