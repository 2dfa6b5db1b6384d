-- uses: clean_purchases, route_purchases, web_events, offline_events
WITH orders AS (
    SELECT c.order_id, CASE
               WHEN count(w.row_seq) > 0 THEN 'web7d' WHEN count(o.row_seq) > 0 THEN 'offline62d' ELSE 'none'
           END AS route,
           coalesce(min(w.row_seq), min(o.row_seq), min(c.row_seq)) AS row_seq, count(*) AS copies
    FROM clean_purchases c
    LEFT JOIN web_events w ON w.row_seq = c.row_seq
    LEFT JOIN offline_events o ON o.row_seq = c.row_seq
    WHERE c.order_id IS NOT NULL GROUP BY c.order_id
)
SELECT orders.*, coalesce(w.event_id, o.event_id) AS event_id, skip_reason
FROM orders
JOIN route_purchases USING (row_seq)
LEFT JOIN web_events w USING (row_seq)
LEFT JOIN offline_events o USING (row_seq)
WHERE mode = if(route = 'none', 'offline62d', 'web7d')
