-- uses: recent_cohort_payments, order_item_arrays
SELECT * FROM recent_cohort_payments LEFT JOIN order_item_arrays USING (order_id)
