-- uses: order_attempts
SELECT namespace, order_id, sha256(namespace || '|Purchase|' || order_id) AS event_id, attempts, accepted,
       if(accepted > 0, 'sent', 'failed') AS state, first_accepted_at, last_batch_id
FROM order_attempts
