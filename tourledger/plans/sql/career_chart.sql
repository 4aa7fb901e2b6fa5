-- Every player's singles rank over time, with each title marked on the next ranking week.
WITH points AS (
    SELECT r.*, coalesce(nullif(player_name, ''), player_id) AS series_label,
           lag(day, 1, day - 1) OVER (PARTITION BY player_id ORDER BY day) AS day_before
    FROM {{ranked}} r JOIN players USING (player_id)
    WHERE ranking_type = 'singles' AND day >= DATE '1970-01-01')
SELECT p.player_id, week_date, series_label, player_rank, points, count(tier) AS title_count,
       coalesce(list(coalesce(tournament_name, '') ORDER BY tier, end_day, coalesce(tournament_name, ''))
                FILTER (tier IS NOT NULL), []) AS title_names,
       arg_min(tournament_type, tier) AS primary_type
FROM points p
LEFT JOIN (SELECT * FROM {{titles}} WHERE ranking_type = 'singles') t
    ON t.player_id = p.player_id AND end_day > day_before AND end_day <= day
GROUP BY ALL
