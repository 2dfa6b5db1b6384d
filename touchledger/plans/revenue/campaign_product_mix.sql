-- uses: attribute_all_payments
WITH sold AS (
    SELECT utm_campaign, l.*, count(DISTINCT order_id) OVER (PARTITION BY utm_campaign) AS campaign_orders
    FROM (SELECT DISTINCT ON (order_id) * FROM attribute_all_payments ORDER BY payment_date, payment_id)
    JOIN order_line l USING (order_id)
    WHERE root_session_id IS NOT NULL AND platform = 'Laravel'
)
SELECT utm_campaign, order_item_sku, count(DISTINCT order_id) AS orders,
       coalesce(sum(order_line_quantity), 0)::BIGINT AS units,
       coalesce(sum(order_line_amount), 0)::DECIMAL(28, 2) AS line_revenue, orders / max(campaign_orders) AS order_share
FROM sold GROUP BY utm_campaign, order_item_sku
