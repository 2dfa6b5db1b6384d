-- uses: touched_payments
SELECT utm_campaign, window_days, count(*) FILTER (lag_seconds <= window_days * 86400) AS n_payments,
       sum(if(lag_seconds <= window_days * 86400, amount, 0))::DECIMAL(28, 2) AS revenue,
       n_payments / count(*) AS payment_share
FROM (SELECT *, unnest([1, 7, 28, 62]) AS window_days FROM touched_payments) GROUP BY utm_campaign, window_days
