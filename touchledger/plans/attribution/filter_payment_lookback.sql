-- uses: filter_platform
SELECT * FROM filter_platform
WHERE payment_created_at_pt >= TIMESTAMP '2024-01-22' AND payment_created_at_pt < TIMESTAMP '2024-01-29'
