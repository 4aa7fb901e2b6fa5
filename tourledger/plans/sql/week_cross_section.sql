-- Everyone's standing in one week, placed by rank and by points, with display labels.
SELECT ranking_type, player_id, coalesce(nullif(player_name, ''), player_id) AS series_label, player_rank, points,
       format('{:,}', points) AS points_label,
       CASE WHEN player_rank IS NOT NULL
            THEN row_number() OVER (PARTITION BY ranking_type ORDER BY player_rank NULLS LAST, player_id) END
                AS place_by_rank,
       CASE WHEN points IS NOT NULL
            THEN row_number() OVER (PARTITION BY ranking_type ORDER BY points DESC NULLS LAST, player_id) END
                AS place_by_points
FROM rankings LEFT JOIN players USING (player_id)
WHERE week_date = '2021-12-27' AND player_id IS NOT NULL
