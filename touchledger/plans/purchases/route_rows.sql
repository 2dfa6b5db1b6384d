-- uses: route_purchases
SELECT row_seq, nullif(r.skip_reason, 'attribution') IS NULL AS kept,
       nullif(r.skip_reason, 'attribution') AS skip_reason
FROM route_purchases r WHERE mode = 'web7d'
