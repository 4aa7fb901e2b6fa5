-- Each player's last five years as one ordered array of points.
SELECT ranking_type, player_id, coalesce(nullif(player_name, ''), player_id) AS series_label, count(*) AS point_count,
       list(struct_pack(week_date, player_rank, points) ORDER BY day) AS series_points
FROM {{ranked}} LEFT JOIN players USING (player_id)
WHERE day >= DATE '2020-07-02'
GROUP BY ALL
