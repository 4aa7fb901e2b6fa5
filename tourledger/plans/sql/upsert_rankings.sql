-- Upsert the ranking feed into the history, and report what changed in each list.
WITH actions AS (
    SELECT n.ranking_type, n.week_date, o.week_date IS NULL AS is_new,
           [n.player_rank, n.points, n.points_move, n.tournaments_played, n.dropping, n.next_best] IS DISTINCT FROM
           [o.player_rank, o.points, o.points_move, o.tournaments_played, o.dropping, o.next_best] AS differs
    FROM {{newest_rankings}} n
    LEFT JOIN rankings o ON o.ranking_type = n.ranking_type AND o.week_date = n.week_date
        AND o.player_id IS NOT DISTINCT FROM n.player_id)
SELECT *
FROM (SELECT ranking_type, week_date, count(DISTINCT row_id) AS feed_rows FROM ranking_feed GROUP BY ALL)
JOIN (SELECT ranking_type, week_date, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new AND differs) AS updated,
             count(*) FILTER (NOT is_new AND NOT differs) AS unchanged
      FROM actions GROUP BY ALL) USING (ranking_type, week_date)
JOIN (SELECT ranking_type, week_date, count(*) AS rows_after, max(points) AS max_points_after
      FROM {{stream_ranking_ingest}} GROUP BY ALL) USING (ranking_type, week_date)
