-- The answers to all logged lookups of players by id, each in the order asked for.
WITH lists AS (
    SELECT request_id, {{pieces: ids}} AS asked
    FROM (SELECT request_id, {{values_of: 'ids'}}[-1] AS ids FROM {{requests}} WHERE url_path = '/players'))
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY position) AS place, player_id, player_name,
       birthdate, country
FROM (SELECT request_id, unnest(asked) AS player_id, generate_subscripts(asked, 1) AS position FROM lists)
JOIN players USING (player_id)
