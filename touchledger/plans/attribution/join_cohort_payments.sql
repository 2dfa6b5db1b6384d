-- uses: filter_payment_lookback, repeat_buyer_cohort
SELECT * FROM filter_payment_lookback SEMI JOIN repeat_buyer_cohort USING (user_id)
