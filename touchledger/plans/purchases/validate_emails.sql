-- uses: trimmed_purchases
SELECT row_seq, CASE
           WHEN length(email) <= 254 AND length(split_part(email, '@', 1)) <= 64 AND regexp_full_match(
               email,
               '[\w!#$%&''*+/=?^`{|}~-]+(\.[\w!#$%&''*+/=?^`{|}~-]+)*'
               || '@([[:alnum:]]([[:alnum:]-]{0,61}[[:alnum:]])?\.)+[[:alpha:]]([[:alnum:]-]{0,61}[[:alnum:]])?')
           THEN email
       END AS email
FROM trimmed_purchases
