WITH arrivals AS (
    SELECT 'payments' AS source_table, 900 AS allowed, loaded_at, payment_created_at_pt AS happened_at
    FROM (SELECT DISTINCT * FROM payments)
    UNION ALL
    SELECT 'session_starts', 1800, loaded_at, created_at_pt FROM (SELECT DISTINCT * FROM session_starts)
)
SELECT source_table, loaded_at::DATE AS load_day, count(*) AS n_rows, count(*) - count(lag) AS undated,
       count(*) FILTER (lag > allowed) AS late, list(lag ORDER BY lag)[(count(lag) * 95 + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM (SELECT *, floor((epoch_us(loaded_at) - epoch_us(happened_at)) / 1e6)::BIGINT AS lag FROM arrivals)
GROUP BY ALL
