-- Every logged search, listing and history request with 'ok' or the reason why its parameters are refused.
WITH asked AS (
    SELECT request_id, url_path,
           {{values_of: 'q'}}[-1] AS term,
           {{values_of: 'country'}}[-1] AS country,
           {{values_of: 'ranking_type'}}[-1] AS kind,
           {{values_of: if(url_path = '/tournaments', 'year', 'limit')}}[-1] AS number,
           {{values_of: if(url_path = '/players', 'has_bio', 'latest_only')}}[-1] AS flag
    FROM {{requests}}
    WHERE url_path IN ('/players/search', '/rankings/stored', '/players', '/tournaments'))
SELECT request_id, url_path,
       CASE WHEN url_path = '/players/search' AND coalesce(term, '') = '' THEN 'no_search_text'
            WHEN url_path = '/players/search' THEN if(try(regexp_matches('', lower(term))) IS NULL, 'bad_pattern', 'ok')
            WHEN url_path = '/tournaments' THEN if(malformed, 'bad_year', 'ok')
            WHEN url_path = '/rankings/stored' AND kind NOT IN ('singles', 'doubles') THEN 'bad_ranking_type'
            WHEN malformed OR try_cast(digits AS DOUBLE) NOT BETWEEN 0 AND if(url_path = '/players', 500, 5000)
                THEN 'bad_limit'
            WHEN NOT regexp_full_match(lower(flag), '[01tfyn]|true|false|yes|no|on|off') THEN 'bad_flag'
            WHEN url_path = '/players' AND country <> '' AND try(regexp_matches('', lower(country))) IS NULL
                THEN 'bad_pattern'
            ELSE 'ok' END AS verdict
FROM (SELECT *, {{trimmed: number}} AS digits, NOT regexp_full_match(digits, '[+-]?\d+') AS malformed FROM asked)
