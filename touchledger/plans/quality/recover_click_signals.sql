-- uses: clean_purchases, route_purchases, attribute_all_payments
WITH firsts AS (
    SELECT DISTINCT ON (p.order_id) p.order_id::VARCHAR AS order_id, payment_id,
           nullif(nullif(fbclid, ''), '0') AS fbclid, nullif(nullif(utm_source, ''), '0') AS utm_source
    FROM attribute_all_payments p ORDER BY payment_date, payment_id
)
SELECT row_seq, order_id, payment_id, f.fbclid, f.utm_source, coalesce(f.fbclid, f.utm_source) IS NOT NULL AS recovered
FROM clean_purchases JOIN route_purchases USING (row_seq) LEFT JOIN firsts f USING (order_id)
WHERE skip_reason = 'attribution'
