-- For every ranking row, the player's form over the trailing 52 weeks.
SELECT ranking_type, player_id, week_date, player_rank, count(*) OVER trailing_year AS weeks_listed,
       min(player_rank) OVER trailing_year AS best_rank_52w, avg(points) OVER trailing_year AS mean_points_52w,
       player_rank IS NOT NULL AND coalesce(player_rank < min(player_rank) OVER earlier, true) AS career_high
FROM {{dated}} WHERE player_id IS NOT NULL
WINDOW trailing_year AS (PARTITION BY ranking_type,
    player_id ORDER BY day RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY ranking_type, player_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
