-- Long absences from the rankings, and how soon the earlier rank was regained.
WITH listed AS MATERIALIZED (SELECT * FROM {{numbered}} WHERE player_id IS NOT NULL),
gaps AS (
    SELECT ranking_type, player_id, lag(week_date) OVER career AS left_week, week_date AS return_week,
           list_no - lag(list_no) OVER career - 1 AS lists_missed, lag(player_rank) OVER career AS rank_before,
           player_rank AS rank_after
    FROM listed WINDOW career AS (PARTITION BY ranking_type, player_id ORDER BY day))
SELECT *, (SELECT min(week_date) FROM listed r
           WHERE r.ranking_type = gaps.ranking_type AND r.player_id = gaps.player_id
             AND week_date >= return_week AND player_rank <= rank_before) AS recovered_week
FROM gaps WHERE lists_missed >= 8
