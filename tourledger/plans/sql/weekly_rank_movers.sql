-- The ten biggest risers and fallers of every list.
WITH listed AS MATERIALIZED {{numbered}},
moves AS (
    SELECT n.ranking_type, n.week_date, n.player_id, n.player_rank, o.player_rank AS previous_rank,
           o.player_rank - n.player_rank AS rank_gain, if(rank_gain > 0, 'up', 'down') AS direction
    FROM listed n JOIN listed o
        ON o.ranking_type = n.ranking_type AND o.player_id = n.player_id AND o.list_no = n.list_no - 1
    WHERE o.player_rank <> n.player_rank)
SELECT ranking_type, week_date, direction,
       row_number() OVER (PARTITION BY ranking_type, week_date, direction ORDER BY abs(rank_gain) DESC, player_rank,
           player_id) AS place,
       player_id, player_rank, previous_rank, rank_gain
FROM moves QUALIFY place <= 10
