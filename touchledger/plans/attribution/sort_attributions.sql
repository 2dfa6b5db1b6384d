-- uses: distinct_attributions
SELECT * FROM distinct_attributions ORDER BY payment_date, order_id NULLS LAST
