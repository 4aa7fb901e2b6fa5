-- The default history listing: the first rows of each ranking type by date.
SELECT *, row_number() OVER (PARTITION BY ranking_type ORDER BY week_date, player_id NULLS FIRST) AS place
FROM rankings QUALIFY place <= 1000
