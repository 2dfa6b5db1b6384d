-- uses: route_purchases
-- reads purchases_of_both_sources as raw_purchases
WITH checked AS (
    SELECT *, greatest(coalesce(batch_size, 400), 1) AS size, CASE
               WHEN coalesce(mode, '') NOT IN ('web7d', 'offline62d') THEN 'mode'
               WHEN coalesce(if(mode = 'web7d', pixel_id, dataset_id), '') IN ('', '0') THEN 'id'
               WHEN (csv_given OR sql_given) IS NOT TRUE THEN 'source'
           END AS refusal
    FROM replay_configs
), routed AS (
    SELECT config_id, kept OR coalesce(strict_attr = 0 AND skip_reason = 'attribution', false) AS taken,
           (row_number() OVER (PARTITION BY config_id, taken) + size - 1) // size % 10 IN (2, 7) AS lost
    FROM checked JOIN route_purchases USING (mode) JOIN raw_purchases USING (row_seq)
    WHERE from_csv = coalesce(csv_given, false)
), counts AS (
    SELECT config_id, count(taken) AS processed, count(*) FILTER (taken) AS kept,
           count(*) FILTER (taken AND NOT lost) AS sent, count(*) FILTER (NOT taken) AS skipped,
           count(*) FILTER (taken AND lost) AS failed, mode = 'web7d' AND coalesce(test_flag, 1) != 0 AS test
    FROM checked LEFT JOIN routed USING (config_id) WHERE refusal IS NULL GROUP BY ALL
)
SELECT config_id, mode, refusal, processed, kept, sent, skipped, failed, test, failed = 0 AS success
FROM checked LEFT JOIN counts USING (config_id)
