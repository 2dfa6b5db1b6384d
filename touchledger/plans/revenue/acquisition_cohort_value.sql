-- uses: attribute_all_payments
WITH paid AS (
    SELECT user_id, amount, date_trunc('week', payment_date)::DATE AS paid_week,
           date_trunc('week', first(payment_date) OVER timeline)::DATE AS cohort_week,
           first(ad_channel) OVER timeline AS ad_channel
    FROM attribute_all_payments WHERE user_id IS NOT NULL AND amount > 0
    WINDOW timeline AS (PARTITION BY user_id ORDER BY payment_date, payment_id)
), weeks AS (
    SELECT cohort_week, ad_channel, ((paid_week - cohort_week) // 7)::INT AS week_no, cohort_size,
           count(DISTINCT user_id) AS active_buyers, sum(amount)::DECIMAL(28, 2) AS revenue
    FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week, ad_channel) AS cohort_size FROM paid)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER so_far)::DOUBLE / cohort_size AS value_per_buyer
FROM weeks
WINDOW so_far AS (PARTITION BY cohort_week, ad_channel ORDER BY week_no)
