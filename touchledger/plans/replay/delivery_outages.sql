-- uses: reply_outcomes
WITH ordered AS (
    SELECT *, count(*) FILTER (ok) OVER timeline AS accepted_before, lead(sent_at) OVER timeline AS next_at
    FROM reply_outcomes WINDOW timeline AS (PARTITION BY namespace ORDER BY sent_at, batch_id)
)
SELECT first(batch_id ORDER BY sent_at, batch_id) AS first_batch_id, namespace, min(sent_at) AS started_at,
       max(sent_at) AS ended_at, count(*) AS batches, sum(n_events)::BIGINT AS lost_events,
       last(next_at ORDER BY sent_at, batch_id) AS recovered_at
FROM ordered WHERE NOT ok GROUP BY namespace, accepted_before HAVING count(*) > 1
