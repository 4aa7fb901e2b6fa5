-- Every different chart that visitors opened, under the one link that stands for it, to key a cache by.
WITH links AS (
    SELECT *, replace(replace(replace(url_encode(array_to_string(player_ids, ',')), '%20', '+'), '%2A', '*'), '~',
           '%7E')
                  AS encoded_ids
    FROM {{parse_share_links}})
SELECT concat_ws('&',
           'players=' || nullif(encoded_ids, ''),
           'type=' || nullif(ranking_type, 'singles'),
           'axis=' || nullif(axis, 'date'),
           'metric=' || nullif(metric, 'rank'),
           'range=' || if(range_pinned, date_range, NULL),
           'titles=' || CASE len(title_types) WHEN 4 THEN NULL WHEN 0 THEN 'none'
                             ELSE array_to_string(title_types, '%2C') END) AS share_query,
       max(list_unique(player_ids))::BIGINT AS player_count,
       count(*) AS request_count,
       min(request_id) AS first_request_id
FROM links
GROUP BY ALL
