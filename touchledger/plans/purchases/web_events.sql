-- uses: build_web_events, route_purchases
SELECT * FROM build_web_events WHERE row_seq IN (SELECT row_seq FROM route_purchases WHERE mode = 'web7d' AND kept)
