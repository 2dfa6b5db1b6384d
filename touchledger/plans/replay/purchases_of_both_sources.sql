-- uses: csv_purchases
SELECT row_number() OVER () AS row_seq, * EXCLUDE (row_seq)
FROM (SELECT true AS from_csv, * FROM csv_purchases UNION ALL BY NAME SELECT false AS from_csv, * FROM purchases)
