-- uses: trimmed_purchases
SELECT row_seq,
       translate(coalesce(currency, 'USD'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency
FROM trimmed_purchases
