-- The size, coverage and freshness of each dataset, also written as one JSON document.
{{rankings_summary: 'singles'}}
UNION ALL BY NAME
{{rankings_summary: 'doubles'}}
UNION ALL BY NAME
SELECT 'players' AS dataset, count(*) AS row_count, count(*) FILTER ({{has_bio}}) AS with_bio,
       {{percent: with_bio}} AS bio_pct,
       count(birthdate) AS with_birthdate, {{percent: with_birthdate}} AS birthdate_pct,
       count(DISTINCT country) AS countries
FROM players
UNION ALL BY NAME
SELECT 'tournaments' AS dataset, count(*) AS row_count, min(season) || '-' || max(season) AS year_range,
       (SELECT string_agg(tournament_type || ':' || size, ',' ORDER BY tournament_type)
        FROM (SELECT tournament_type, count(*) AS size FROM tournaments GROUP BY ALL)) AS type_counts,
       count(singles_winner_name) AS with_winners, {{percent: with_winners}} AS winner_pct
FROM tournaments
