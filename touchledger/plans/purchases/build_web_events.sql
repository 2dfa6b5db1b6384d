-- uses: purchase_fields, build_identity, route_rows
SELECT row_seq, 'Purchase' AS event_name, event_time, 'website' AS action_source, event_source_url,
       sha256('123456|Purchase|' || order_id) AS event_id, user_data,
       struct_pack(currency, value, order_id) AS custom_data
FROM purchase_fields JOIN build_identity USING (row_seq) JOIN route_rows USING (row_seq)
WHERE kept
