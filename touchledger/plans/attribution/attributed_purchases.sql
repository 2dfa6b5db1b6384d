-- uses: distinct_attributions, contact_rows, order_item_arrays
SELECT pk_user_orders, user_id, email, phone, zipcode, a.* EXCLUDE (pk_user_orders, user_id, email), order_items
FROM distinct_attributions a LEFT JOIN contact_rows USING (user_id) LEFT JOIN order_item_arrays USING (order_id)
ORDER BY payment_date, a.order_id NULLS LAST
