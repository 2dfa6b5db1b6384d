-- uses: filter_required_fields
SELECT * FROM filter_required_fields WHERE event_time BETWEEN 1705881600 AND 1706486400
