-- Every title with its winner's next ranking week, or the reason why it has none.
WITH spans AS (
    SELECT season, tournament_type, tournament_name, start_date, ranking_type, player_id, end_date, end_day,
           min(day) AS first_day, max(day) AS last_day, min(day) FILTER (day >= end_day) AS next_day,
           arg_min(player_rank, day) FILTER (day >= end_day) AS next_rank
    FROM {{titles}} LEFT JOIN {{ranked}} USING (ranking_type, player_id)
    GROUP BY ALL)
SELECT season, tournament_type, tournament_name, start_date, ranking_type, player_id, end_date,
       CASE WHEN end_day IS NULL THEN 'bad_date' WHEN first_day IS NULL THEN 'no_series'
            WHEN end_day < first_day THEN 'before_first' WHEN end_day > last_day THEN 'after_last'
            ELSE 'matched' END AS match_status,
       if(match_status = 'matched', next_day::VARCHAR, NULL) AS week_date,
       if(match_status = 'matched', next_rank, NULL) AS player_rank,
       if(match_status = 'matched', next_day - end_day, NULL) AS lag_days
FROM spans
