-- The dated rankings that have a player and a rank.
SELECT * FROM {{dated}} WHERE player_id IS NOT NULL AND player_rank IS NOT NULL
