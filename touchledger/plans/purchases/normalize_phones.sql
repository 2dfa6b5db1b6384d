-- uses: resolve_columns
SELECT row_seq, CASE WHEN length(digits) >= 10 THEN '+' || digits END AS phone
FROM (SELECT row_seq, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM resolve_columns)
