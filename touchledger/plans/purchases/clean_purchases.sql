-- uses: clean_text_fields, parse_amounts, normalize_currency
SELECT row_seq, order_id, value, currency, zip, ip, user_agent, event_source_url, fbc, fbp, fbclid, utm_source
FROM clean_text_fields JOIN parse_amounts USING (row_seq) JOIN normalize_currency USING (row_seq)
