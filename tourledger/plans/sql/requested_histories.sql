-- The full history, in date order, of every player whose history was requested.
WITH asked AS (
    SELECT coalesce(kind, 'singles') AS ranking_type, unnest({{pieces: ids}}) AS player_id
    FROM (SELECT {{values_of: 'ranking_type'}}[-1] AS kind, {{values_of: 'player_ids'}}[-1] AS ids
          FROM {{requests}} WHERE url_path = '/rankings/stored'))
SELECT *, row_number() OVER (PARTITION BY ranking_type, player_id ORDER BY week_date) AS place
FROM rankings SEMI JOIN asked USING (ranking_type, player_id)
WHERE ranking_type IN ('singles', 'doubles')
