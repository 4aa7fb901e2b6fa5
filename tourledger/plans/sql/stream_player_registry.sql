-- The players after the ranking feed has registered new ones and filled missing slugs.
WITH first_sightings AS (
    SELECT player_id, player_name, player_slug FROM {{fetched_rankings}}
    WHERE player_id IS NOT NULL AND player_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at, row_id) = 1)
SELECT p.* REPLACE (coalesce(p.player_slug, s.player_slug) AS player_slug)
FROM players p LEFT JOIN first_sightings s USING (player_id)
UNION ALL BY NAME
SELECT * FROM first_sightings ANTI JOIN players USING (player_id)
