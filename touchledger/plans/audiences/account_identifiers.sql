-- Every account's emails and phones, in the shape of the purchases table.
SELECT row_number() OVER () AS row_seq, * EXCLUDE (row_seq)
FROM (
    SELECT * FROM purchases WHERE false
    UNION ALL BY NAME SELECT DISTINCT user_id, email FROM payments
    UNION ALL BY NAME SELECT DISTINCT user_id, phone FROM dim_users
)
