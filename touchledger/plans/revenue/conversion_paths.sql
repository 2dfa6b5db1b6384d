-- uses: purchase_journeys
WITH changes AS (
    SELECT * FROM purchase_journeys
    QUALIFY ad_channel IS DISTINCT FROM lag(ad_channel) OVER (PARTITION BY user_id, payment_id ORDER BY step_no)
), walks AS (
    SELECT user_id, payment_id, amount, string_agg(ad_channel, ' > ' ORDER BY step_no) AS path FROM changes GROUP BY ALL
)
SELECT path, count(*) AS journeys, count(payment_id) AS conversions,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       conversions / journeys AS conversion_rate
FROM walks GROUP BY path
