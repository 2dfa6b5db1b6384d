-- uses: touched_payments
WITH ads AS (
    SELECT date_trunc('week', payment_date)::DATE AS week_start, ad_channel, ad_attribution_id,
           count(*) AS n_payments, sum(amount)::DECIMAL(28, 2) AS revenue
    FROM touched_payments GROUP BY ALL
)
SELECT week_start, ad_channel,
       (row_number() OVER (PARTITION BY week_start, ad_channel ORDER BY revenue DESC, ad_attribution_id))::INT AS place,
       ad_attribution_id, n_payments, revenue,
       (sum(revenue) OVER (PARTITION BY week_start, ad_channel))::DECIMAL(28, 2) AS channel_revenue
FROM ads QUALIFY place <= 5
