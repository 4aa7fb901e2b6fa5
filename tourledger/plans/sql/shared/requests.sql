-- Each request once, with its client and its decoded parameters.
SELECT request_id, requested_at, url_path,
       coalesce(nullif(CASE WHEN forwarded_for <> '' THEN {{trimmed: split_part(forwarded_for, ',', 1)}}
                            ELSE peer_ip END, ''), 'unknown') AS client_key,
       list_transform(string_split(regexp_replace(coalesce(query_string, ''), '^\?', ''), '&'),
           lambda pair: struct_pack(
           name := {{form_decoded: split_part(pair, '=', 1)}},
           value := {{form_decoded: regexp_extract(pair, '(?s)=(.*)', 1)}})) AS parameters
FROM (SELECT DISTINCT * FROM web_requests)
