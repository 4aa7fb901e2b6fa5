-- Write the full statistical report, and return its numeric section.
SELECT 'rankings_singles' AS dataset, 'player_rank' AS column_name, *
FROM {{numeric_figures: player_rank FROM rankings WHERE ranking_type = 'singles'}}
UNION ALL SELECT 'rankings_singles', 'points', *
FROM {{numeric_figures: points FROM rankings WHERE ranking_type = 'singles'}}
UNION ALL SELECT 'rankings_doubles', 'player_rank', *
FROM {{numeric_figures: player_rank FROM rankings WHERE ranking_type = 'doubles'}}
UNION ALL SELECT 'rankings_doubles', 'points', *
FROM {{numeric_figures: points FROM rankings WHERE ranking_type = 'doubles'}}
UNION ALL SELECT 'players', 'height_cm', * FROM {{numeric_figures: height_cm FROM players}}
UNION ALL SELECT 'players', 'weight_kg', * FROM {{numeric_figures: weight_kg FROM players}}
UNION ALL SELECT 'tournaments', 'season', * FROM {{numeric_figures: season FROM tournaments}}
