-- Each country's depth, points and best player on every list.
WITH countries AS (
    SELECT ranking_type, week_date, country, count(*) AS player_count,
           count(*) FILTER (player_rank <= 100) AS top_100_count,
           coalesce(sum(points), 0)::BIGINT AS total_points, min(player_rank) AS best_rank,
           first(player_id ORDER BY player_rank, player_id) AS best_player_id
    FROM rankings LEFT JOIN players USING (player_id)
    WHERE player_id IS NOT NULL AND player_rank IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (best_rank, best_player_id),
       total_points / nullif(sum(total_points) OVER (PARTITION BY ranking_type, week_date), 0) AS points_share,
       best_rank, best_player_id
FROM countries
