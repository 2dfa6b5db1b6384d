-- uses: touched_payments
SELECT ad_channel, payment_date::DATE + age::INT AS report_day,
       sum(if(age = 0, amount, 0))::DECIMAL(28, 2) AS day_revenue,
       sum(amount)::DECIMAL(28, 2) AS revenue_7d, count(DISTINCT user_id) AS buyers_7d
FROM (SELECT *, unnest(range(7)) AS age FROM touched_payments) GROUP BY ALL
