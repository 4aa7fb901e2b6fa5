-- The ten countries with the most players, and the ten that host the most tournaments.
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, country) AS place, country,
       count(*) AS row_count
FROM (SELECT 'players' AS dataset, country FROM players UNION ALL SELECT 'tournaments', country_code FROM tournaments)
WHERE country IS NOT NULL GROUP BY dataset, country QUALIFY place <= 10
