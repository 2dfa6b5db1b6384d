-- uses: filter_valid_payments
SELECT * FROM filter_valid_payments WHERE platform = 'Laravel'
