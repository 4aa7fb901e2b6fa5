-- Each ranking's newest feed row.
SELECT * EXCLUDE (row_id, fetched_at, player_name, player_slug) FROM {{fetched_rankings}}
QUALIFY row_number() OVER (PARTITION BY ranking_type, week_date, player_id ORDER BY fetched_at DESC, row_id DESC) = 1
