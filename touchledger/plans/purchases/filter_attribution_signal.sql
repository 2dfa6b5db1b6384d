-- uses: clean_text_fields
SELECT row_seq, fbc, fbp, fbclid, utm_source FROM clean_text_fields
WHERE coalesce(fbc, fbp, fbclid, utm_source) IS NOT NULL
