-- Three listings of tournaments: one season, one type, and one type in one season.
SELECT 'by_season' AS listing, * FROM tournaments WHERE season = 2024
UNION ALL
SELECT 'by_type', * FROM tournaments WHERE tournament_type = 'gs'
UNION ALL
SELECT 'by_both', * FROM tournaments WHERE season = 2023 AND tournament_type = 'ch'
