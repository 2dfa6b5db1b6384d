-- uses: touched_payments
SELECT (3 - grouping(ad_channel) - grouping(utm_campaign) - grouping(ad_attribution_id))::INT AS depth,
       ad_channel, utm_campaign, ad_attribution_id, count(*) AS n_payments, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers, sum(amount)::DECIMAL(28, 2) AS revenue
FROM touched_payments GROUP BY ROLLUP (ad_channel, utm_campaign, ad_attribution_id) HAVING count(*) > 0
