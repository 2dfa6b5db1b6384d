-- uses: clean_purchases, filter_valid_payments
WITH feed AS (
    SELECT DISTINCT ON (order_id) order_id, value AS feed_value, currency AS feed_currency
    FROM clean_purchases WHERE order_id IS NOT NULL AND value IS NOT NULL ORDER BY row_seq DESC
), charged AS (
    SELECT order_id::VARCHAR AS order_id, count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM (SELECT DISTINCT * FROM filter_valid_payments WHERE order_id IS NOT NULL) GROUP BY ALL
)
SELECT *, CASE
           WHEN n_payments IS NULL THEN 'feed_only'
           WHEN feed_value IS NULL THEN 'payments_only'
           WHEN feed_currency != 'USD' THEN 'other_currency'
           WHEN abs(feed_value - paid::DOUBLE) > 0.005 THEN 'differs'
           ELSE 'agrees'
       END AS status
FROM feed FULL JOIN charged USING (order_id)
