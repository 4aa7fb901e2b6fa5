-- The ten players with the highest points ever, for each ranking type.
SELECT ranking_type, row_number() OVER (PARTITION BY ranking_type ORDER BY max(points) DESC, player_id) AS place,
       player_id, max(points) AS max_points
FROM rankings WHERE player_id IS NOT NULL AND points IS NOT NULL
GROUP BY ranking_type, player_id QUALIFY place <= 10
