-- uses: validate_emails, normalize_phones, clean_text_fields
SELECT row_seq, sha256(lower(email)) AS em, sha256(phone) AS ph, sha256(lower(zip)) AS zp
FROM validate_emails JOIN normalize_phones USING (row_seq) JOIN clean_text_fields USING (row_seq)
