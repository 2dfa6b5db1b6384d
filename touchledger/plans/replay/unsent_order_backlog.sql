-- uses: first_events, order_attempts
SELECT namespace, make_timestamp(event_time * 1000000)::DATE + days AS expires_on,
       if(attempts IS NULL, 'never_tried', 'failed') AS state, currency, count(*) AS orders, sum(value) AS total_value
FROM first_events LEFT JOIN order_attempts USING (namespace, order_id)
WHERE coalesce(accepted, 0) = 0
GROUP BY ALL
