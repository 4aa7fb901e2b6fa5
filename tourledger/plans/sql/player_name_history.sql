-- The names and slugs under which each player was listed over time.
WITH changes AS (
    SELECT *, (player_name, player_slug) IS DISTINCT FROM lag((player_name, player_slug)) OVER in_order AS changed
    FROM {{fetched_rankings}} WHERE player_id IS NOT NULL AND player_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY player_id ORDER BY fetched_at, row_id)),
versions AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY player_id ORDER BY fetched_at, row_id) AS version_no
    FROM changes)
SELECT player_id, version_no, player_name, player_slug, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY player_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM versions GROUP BY player_id, version_no, player_name, player_slug
