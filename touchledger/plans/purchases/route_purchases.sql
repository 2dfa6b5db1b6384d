-- uses: purchase_fields
WITH routed AS (
    SELECT row_seq, mode, CASE
               WHEN order_id IS NULL THEN 'order_id'
               WHEN value IS NULL THEN 'value'
               WHEN event_time IS NULL THEN 'event_time'
               WHEN event_time NOT BETWEEN oldest AND 1706486400 THEN 'window'
               WHEN mode = 'web7d' AND coalesce(fbc, fbp, fbclid, utm_source) IS NULL THEN 'attribution'
           END AS skip_reason
    FROM (SELECT *, unnest(['web7d', 'offline62d']) AS mode, unnest([1705881600, 1701129600]) AS oldest
          FROM purchase_fields)
)
SELECT row_seq, mode, skip_reason IS NULL AS kept, skip_reason FROM routed
