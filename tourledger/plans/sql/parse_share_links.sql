-- The chart settings that each logged link stands for.
WITH links AS (
    SELECT request_id, {{values_of: 'players'}}[1] AS players, {{values_of: 'p'}}[1] AS alias,
           {{values_of: 'type'}}[1] AS kind, {{values_of: 'axis'}}[1] AS x, {{values_of: 'metric'}}[1] AS y,
           {{values_of: 'range'}}[1] AS span, {{values_of: 'titles'}}[1] AS titles
    FROM {{requests}} WHERE url_path = '/')
SELECT request_id, {{pieces: coalesce(nullif(players, ''), alias, '')}} AS player_ids,
       if(kind = 'doubles', kind, 'singles') AS ranking_type,
       if(x = 'age', x, 'date') AS axis,
       if(y = 'points', y, 'rank') AS metric,
       if(span IN ('YTD', '3Y', '5Y', 'All'), span, '1Y') AS date_range,
       coalesce(span <> '', false) AS range_pinned,
       list_filter(['gs', 'atp', 'ch', 'fu'], lambda name:
           coalesce(titles, '') IN ('', 'all') OR list_contains({{pieces: lower(titles)}}, name)) AS title_types
FROM links
