-- uses: attributed_purchases
SELECT ad_channel, payment_date::DATE AS payment_day, count(*) AS n_rows, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers, coalesce(sum(len(order_items)), 0)::BIGINT AS items
FROM attributed_purchases GROUP BY ALL
