-- uses: purchase_journeys
WITH steps AS (
    SELECT *, amount::DOUBLE AS money,
           pow(0.5,
               (epoch_us(max(touch_start) OVER (PARTITION BY payment_id)) - epoch_us(touch_start)) / 604800e6) AS weight
    FROM purchase_journeys WHERE payment_id IS NOT NULL
)
SELECT ad_attribution_id, count(*) AS touches, sum(if(step_no = 1, money, 0)) AS first_credit,
       sum(if(step_no = n_steps, money, 0)) AS last_credit, sum(money / n_steps) AS linear_credit,
       sum(CASE WHEN n_steps < 3 THEN money / n_steps WHEN step_no IN (1, n_steps) THEN money * 0.4
                ELSE money * 0.2 / (n_steps - 2) END) AS position_credit,
       sum(money * decay_share) AS decay_credit
FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY payment_id) AS decay_share FROM steps)
GROUP BY ad_attribution_id
