-- uses: recent_cohort_payments
SELECT * FROM order_line SEMI JOIN recent_cohort_payments USING (user_id) WHERE platform = 'Laravel'
