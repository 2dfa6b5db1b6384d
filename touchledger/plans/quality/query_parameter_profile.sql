-- uses: link_parameters
SELECT server_name, entry.key AS param, count(*) AS hits,
       count(*) FILTER (entry.type = 'NULL' OR entry.value::VARCHAR = '""') AS empty_values,
       count(*) FILTER (entry.type NOT IN ('NULL', 'VARCHAR')) AS non_text_values,
       count(DISTINCT entry.value ->> '$') FILTER (entry.type = 'VARCHAR') AS distinct_texts,
       entry.key IN ('fbclid', 'utm_source', 'utm_medium', 'utm_campaign', 'utm_content', 'utm_term', 'ad_id',
           'ad_channel') AS known
FROM link_parameters, json_each(parameters) entry
GROUP BY ALL
