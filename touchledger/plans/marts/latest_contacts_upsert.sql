WITH accounts AS (
    SELECT DISTINCT ON (user_id) * FROM dim_users WHERE platform = 'Laravel'
    ORDER BY loaded_at DESC, phone DESC NULLS LAST, customer_identifier DESC NULLS LAST
), locations AS (
    SELECT DISTINCT ON (customer_identifier) * FROM dim_user_geolocation
    ORDER BY loaded_at DESC, final_postal_code DESC NULLS LAST
)
SELECT user_id, phone, customer_identifier, final_postal_code AS zipcode, accounts.loaded_at
FROM accounts LEFT JOIN locations USING (customer_identifier)
