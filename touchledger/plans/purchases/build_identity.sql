-- uses: clean_text_fields, hash_identifiers
SELECT row_seq,
       struct_pack(
           em := if(em IS NULL, NULL, [em]), ph := if(ph IS NULL, NULL, [ph]), zp := if(zp IS NULL, NULL, [zp]),
           client_ip_address := ip, client_user_agent := user_agent, fbc := fbc, fbp := fbp) AS user_data,
       struct_pack(em, ph, zp, client_ip_address := ip, client_user_agent := user_agent) AS match_keys
FROM clean_text_fields JOIN hash_identifiers USING (row_seq)
