-- The distributions of playing hand, backhand and tournament type, and the sizes of recent seasons.
SELECT breakdown, category, count(*) AS row_count
FROM (SELECT 'handedness' AS breakdown, handedness AS category FROM players
      UNION ALL SELECT 'backhand', backhand FROM players
      UNION ALL SELECT 'tournament_type', tournament_type FROM tournaments
      UNION ALL SELECT 'recent_season', season::VARCHAR FROM tournaments
      QUALIFY dense_rank() OVER (ORDER BY season DESC) <= 5)
WHERE category IS NOT NULL GROUP BY ALL
