-- uses: clean_purchases, parse_event_times
SELECT * FROM clean_purchases JOIN parse_event_times USING (row_seq)
