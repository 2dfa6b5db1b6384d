-- uses: trimmed_purchases
SELECT row_seq, nullif(nullif(COLUMNS(* EXCLUDE (row_seq)), ''), '0')
FROM (SELECT row_seq, order_id, zip, fbc, fbp, ip, user_agent, event_source_url, fbclid, utm_source
      FROM trimmed_purchases)
