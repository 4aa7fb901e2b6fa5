-- Each player's newest ranking row, placed by rank.
SELECT *, row_number() OVER (PARTITION BY ranking_type ORDER BY player_rank NULLS FIRST, player_id NULLS FIRST) AS place
FROM (SELECT * FROM rankings
    QUALIFY row_number() OVER (PARTITION BY ranking_type, player_id ORDER BY week_date DESC) = 1)
