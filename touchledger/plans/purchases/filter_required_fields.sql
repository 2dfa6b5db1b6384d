-- uses: purchase_fields
SELECT row_seq, order_id, value, event_time
FROM purchase_fields WHERE order_id IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL
