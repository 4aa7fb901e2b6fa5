-- Every list's ranks recomputed from points, beside the published ones.
SELECT ranking_type, week_date, player_id, player_rank, points,
       rank() OVER (PARTITION BY ranking_type, week_date ORDER BY points DESC) AS points_rank,
       count(*) OVER (PARTITION BY ranking_type, week_date, points) AS tied_count,
       (rank() OVER (PARTITION BY ranking_type, week_date ORDER BY points) - 1)
           / count(*) OVER (PARTITION BY ranking_type, week_date) AS share_below,
       player_rank - points_rank AS rank_gap
FROM rankings WHERE points IS NOT NULL
