-- uses: purchase_fields, build_identity, route_purchases
SELECT row_seq, 'Purchase' AS event_name, event_time, value, currency, order_id, match_keys,
       sha256('789|Purchase|' || order_id) AS event_id, 'other' AS action_source
FROM purchase_fields JOIN build_identity USING (row_seq) JOIN route_purchases USING (row_seq)
WHERE mode = 'offline62d' AND kept
