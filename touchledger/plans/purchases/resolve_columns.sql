-- uses: raw_purchases
SELECT row_seq, coalesce(order_id, id) AS order_id, coalesce(value, amount) AS value,
       coalesce(event_time, created_at) AS event_time, email, phone, coalesce(zip, zipcode) AS zip, currency,
       coalesce(ip, ip_address) AS ip, user_agent, coalesce(event_source_url, source_url) AS event_source_url,
       fbc, fbp, fbclid, utm_source
FROM raw_purchases
