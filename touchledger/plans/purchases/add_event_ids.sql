-- uses: clean_text_fields
SELECT row_seq, order_id, sha256('123456|Purchase|' || order_id) AS event_id FROM clean_text_fields
