-- uses: attributed_purchases, join_cohort_payments
-- The attributed purchases, once per amount paid, in the shape of the purchases table.
SELECT * FROM purchases WHERE false
UNION ALL BY NAME
SELECT row_number() OVER () AS row_seq, a.order_id::VARCHAR AS order_id, amount::VARCHAR AS amount,
       floor(epoch(payment_date))::BIGINT::VARCHAR AS event_time,
       a.email, phone, zipcode, ip_address, event_source_url, fbclid, utm_source
FROM attributed_purchases a
JOIN (SELECT DISTINCT user_id, email, order_id, payment_created_at_pt, amount FROM join_cohort_payments) p
  ON p.user_id = a.user_id AND p.order_id = a.order_id AND payment_created_at_pt = payment_date
 AND p.email IS NOT DISTINCT FROM a.email
