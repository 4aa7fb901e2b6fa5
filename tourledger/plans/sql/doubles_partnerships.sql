-- Every pair that won a doubles title together, with their record.
SELECT player_a, player_b, count(*) AS title_count, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS season_count, arg_min(tournament_type, tier) AS best_type
FROM {{teammates}} WHERE player_a < player_b GROUP BY ALL
