-- How well each optional column is filled.
WITH optional AS (SELECT ranking_type, points_move, tournaments_played, dropping, next_best FROM rankings),
bios AS (
    SELECT birthdate, weight_kg, height_cm, turned_pro, country, birthplace, handedness, backhand, coach FROM players)
SELECT 'rankings_singles' AS dataset, *
FROM {{filled_counts: * EXCLUDE (ranking_type) FROM optional WHERE ranking_type = 'singles'}}
UNION ALL SELECT 'rankings_doubles', *
FROM {{filled_counts: * EXCLUDE (ranking_type) FROM optional WHERE ranking_type = 'doubles'}}
UNION ALL SELECT 'players', *
FROM {{filled_counts: * FROM bios}}
UNION ALL SELECT 'tournaments', *
FROM {{filled_counts: start_date, end_date, singles_winner_id, doubles_winner_ids FROM tournaments}}
