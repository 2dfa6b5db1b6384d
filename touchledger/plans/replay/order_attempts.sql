-- uses: reply_outcomes
SELECT namespace, order_id, count(*) AS attempts, count(*) FILTER (ok) AS accepted,
       min(sent_at) FILTER (ok) AS first_accepted_at, last(batch_id ORDER BY sent_at, batch_id) AS last_batch_id
FROM (SELECT *, unnest(list_distinct(order_ids)) AS order_id FROM reply_outcomes)
WHERE order_id IS NOT NULL
GROUP BY ALL
