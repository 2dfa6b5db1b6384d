-- uses: csv_records
WITH named AS (
    SELECT file_id, record_no, map_from_entries(list_transform(
               list_distinct(header),
               lambda name: (name, cells[len(header) + 1 - list_position(list_reverse(header), name)]))) AS cell
    FROM csv_records WHERE record_no > 0
)
SELECT file_id, record_no, cell['order_id'] AS order_id, cell['id'] AS id, cell['value'] AS value,
       cell['amount'] AS amount, cell['event_time'] AS event_time, cell['created_at'] AS created_at,
       cell['email'] AS email, cell['phone'] AS phone, cell['zip'] AS zip, cell['zipcode'] AS zipcode,
       cell['currency'] AS currency, cell['ip'] AS ip, cell['ip_address'] AS ip_address,
       cell['user_agent'] AS user_agent, cell['event_source_url'] AS event_source_url,
       cell['source_url'] AS source_url, cell['fbc'] AS fbc, cell['fbp'] AS fbp, cell['fbclid'] AS fbclid,
       cell['utm_source'] AS utm_source
FROM named
