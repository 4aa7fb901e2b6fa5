-- Every unbroken run of a player in the top ten.
WITH top AS (
    SELECT *, list_no - row_number() OVER (PARTITION BY ranking_type, player_id ORDER BY day) AS streak
    FROM {{numbered}} WHERE player_id IS NOT NULL AND player_rank <= 10)
SELECT ranking_type, player_id, min(week_date) AS start_week, max(week_date) AS end_week, count(*) AS list_count,
       min(player_rank) AS best_rank, max(week_date) = max(last_list) AS ongoing
FROM top GROUP BY ranking_type, player_id, streak
