-- The top-level members of each reply whose body is a JSON object; of a repeated key, the last.
SELECT DISTINCT ON (batch_id, member.key) batch_id, member.key, member.type, member.value
FROM batch_replies, json_each(if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, '{}')) member
ORDER BY member.id DESC
