-- uses: route_purchases, clean_purchases
WITH reasons AS (
    SELECT mode, loaded_at::DATE AS load_day, coalesce(skip_reason, 'kept') AS reason, count(*) AS n_rows,
           coalesce(sum(c.value) FILTER (c.currency = 'USD'), 0) AS usd_value
    FROM route_purchases JOIN clean_purchases c USING (row_seq) JOIN purchases USING (row_seq)
    GROUP BY ALL
)
SELECT mode, load_day, reason, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY mode, load_day) AS share, usd_value
FROM reasons
