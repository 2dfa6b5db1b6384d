-- Every combination of an account row and a postal code row of its customer.
SELECT user_id, phone, final_postal_code AS zipcode
FROM dim_users LEFT JOIN dim_user_geolocation USING (customer_identifier)
WHERE platform = 'Laravel'
