-- uses: reply_outcomes, response_warnings
SELECT run_id, mode, namespace, min(sent_at) AS started_at,
       (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) // 1000000 AS duration_seconds,
       count(*) AS batches, count(*) FILTER (NOT ok) AS failed_batches, sum(n_events)::BIGINT AS kept,
       sum(if(ok, n_events, 0))::BIGINT AS sent, kept - sent AS failed,
       coalesce(sum(n_warnings), 0)::BIGINT AS warnings, failed = 0 AS success
FROM reply_outcomes
LEFT JOIN (SELECT batch_id, count(*) AS n_warnings FROM response_warnings GROUP BY ALL) USING (batch_id)
GROUP BY run_id, mode, namespace
