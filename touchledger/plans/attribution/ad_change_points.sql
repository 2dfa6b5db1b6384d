-- uses: previous_ad
SELECT * FROM previous_ad WHERE prev_ad_id IS DISTINCT FROM ad_attribution_id
