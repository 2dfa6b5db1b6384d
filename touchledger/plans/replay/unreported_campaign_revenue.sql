-- uses: attribute_all_payments, order_attempts, clean_purchases, route_purchases
WITH orders AS (
    SELECT order_id::VARCHAR AS id, first(utm_campaign ORDER BY payment_date, payment_id) AS utm_campaign,
           sum(amount) AS paid
    FROM attribute_all_payments WHERE order_id IS NOT NULL AND amount > 0 GROUP BY 1
), staged AS (
    SELECT *, CASE
               WHEN id IN (SELECT order_id FROM order_attempts WHERE accepted > 0) THEN 'accepted'
               WHEN id IN (SELECT order_id FROM order_attempts) THEN 'failed'
               WHEN id IN (SELECT order_id FROM clean_purchases JOIN route_purchases USING (row_seq)
                           WHERE mode = 'offline62d' AND kept) THEN 'waiting'
               WHEN id IN (SELECT order_id FROM clean_purchases) THEN 'skipped'
               ELSE 'not_exported'
           END AS stage
    FROM orders
)
SELECT utm_campaign, stage, count(*) AS orders, sum(paid)::DECIMAL(28, 2) AS revenue,
       sum(paid)::DOUBLE / (sum(sum(paid)) OVER (PARTITION BY utm_campaign))::DOUBLE AS revenue_share
FROM staged GROUP BY utm_campaign, stage
