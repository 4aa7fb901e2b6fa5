-- Whole doubles careers laid over each other: points against age, with team titles marked.
WITH points AS (
    SELECT r.*, {{born_on}} AS born_on, lag(day, 1, day - 1) OVER (PARTITION BY player_id ORDER BY day) AS day_before
    FROM {{dated}} r JOIN players USING (player_id)
    WHERE ranking_type = 'doubles' AND points IS NOT NULL AND day >= DATE '1970-01-01')
SELECT p.player_id, week_date, (day - born_on) / 365.25::DOUBLE AS age_years, points, player_rank,
       count(tier) AS title_count, arg_min(tournament_type, tier) AS primary_type
FROM points p
LEFT JOIN (SELECT * FROM {{titles}} WHERE ranking_type = 'doubles') t
    ON t.player_id = p.player_id AND end_day > day_before AND end_day <= day
WHERE day >= born_on
GROUP BY ALL
