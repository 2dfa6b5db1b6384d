-- uses: resolve_columns
SELECT row_seq, value, event_time, phone, ip, user_agent, event_source_url, fbclid, utm_source,
       regexp_replace(COLUMNS('^(order_id|zip|fbc|fbp|email|currency)$'), '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$',
           '', 'g')
FROM resolve_columns
