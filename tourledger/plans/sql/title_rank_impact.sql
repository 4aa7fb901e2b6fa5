-- How much singles titles lift their winners, by season and tournament type.
WITH won AS (
    SELECT *, {{valid_day: start_date}} AS start_day, {{valid_day: end_date}} AS end_day
    FROM tournaments WHERE singles_winner_id IS NOT NULL AND start_day <= end_day),
gains AS (
    SELECT season, tournament_type, tournament_name, start_date,
           arg_max(player_rank, day) FILTER (start_day - day BETWEEN 1 AND 28)
           - arg_min(player_rank, day) FILTER (day - end_day BETWEEN 0 AND 28) AS gain
    FROM won LEFT JOIN {{ranked}} ON player_id = singles_winner_id AND ranking_type = 'singles'
    GROUP BY ALL)
SELECT season, tournament_type, count(*) AS title_count, count(gain) AS measured_count,
       count(*) FILTER (gain > 0) AS improved_count, avg(gain) AS mean_gain, max(gain) AS max_gain
FROM gains GROUP BY ALL
