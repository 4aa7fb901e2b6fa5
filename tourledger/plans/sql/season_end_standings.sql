-- The closing list of every year, with each player's change from the year before.
WITH closing AS (
    SELECT ranking_type, year(day) AS season, player_id, week_date, player_rank, points
    FROM {{dated}} QUALIFY day = max(day) OVER (PARTITION BY ranking_type, year(day)))
SELECT n.*, o.player_rank AS previous_rank, o.player_rank - n.player_rank AS rank_gain
FROM closing n LEFT JOIN closing o
    ON o.ranking_type = n.ranking_type AND o.player_id = n.player_id AND o.season = n.season - 1
WHERE n.player_id IS NOT NULL
