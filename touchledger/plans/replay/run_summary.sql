-- uses: replay_offline_from_sql
SELECT 'offline62d' AS mode, count(*) AS processed, count(outcome) AS kept, count(*) FILTER (outcome = 'sent') AS sent,
       processed - kept AS skipped, kept - sent AS failed, false AS test, failed = 0 AS success
FROM purchases LEFT JOIN replay_offline_from_sql USING (row_seq)
