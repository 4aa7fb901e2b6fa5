-- What each logged name search finds, including the terms that find nobody.
WITH terms AS (
    SELECT {{lower_case: q}} AS term, count(*) AS request_count
    FROM (SELECT {{values_of: 'q'}}[-1] AS q FROM {{requests}} WHERE url_path = '/players/search')
    WHERE q <> '' GROUP BY ALL),
names AS MATERIALIZED (SELECT player_id, {{lower_case: player_name}} AS name FROM players)
SELECT term, request_count, count(player_id) AS match_count, min(player_id) AS first_player_id
FROM terms LEFT JOIN names ON contains(name, term)
GROUP BY ALL
