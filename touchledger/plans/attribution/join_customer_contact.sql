-- uses: recent_cohort_payments, contact_rows
SELECT * FROM recent_cohort_payments LEFT JOIN contact_rows USING (user_id)
