-- Rank quartiles and mean points for each year of age.
SELECT ranking_type, floor((day - born_on) / 365.25::DOUBLE)::BIGINT AS age_years, count(*) AS row_count,
       count(DISTINCT player_id) AS player_count, quantile_cont(player_rank, 0.25) AS rank_q1,
       quantile_cont(player_rank, 0.5) AS rank_median, quantile_cont(player_rank, 0.75) AS rank_q3,
       avg(points) AS mean_points
FROM {{ranked}} JOIN (SELECT player_id, {{born_on}} AS born_on FROM players) USING (player_id)
WHERE born_on <= day
GROUP BY ALL
