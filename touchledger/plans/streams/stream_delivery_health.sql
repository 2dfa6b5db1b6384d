-- uses: reply_outcomes
SELECT namespace, time_bucket(INTERVAL 15 MINUTE, sent_at) - quarters * INTERVAL 15 MINUTE AS window_start,
       count(*) AS batches, count(*) FILTER (NOT ok) AS failed_batches, sum(n_events)::BIGINT AS n_events,
       sum(if(ok, 0, n_events))::BIGINT AS failed_events, failed_batches >= 2 AND failed_batches > batches / 2 AS alert
FROM (SELECT *, unnest(range(4)) AS quarters FROM reply_outcomes) GROUP BY namespace, window_start
