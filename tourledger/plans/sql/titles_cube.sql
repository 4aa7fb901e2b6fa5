-- Tournament and champion counts by season, type and host country, with all subtotals.
SELECT grouping(season, tournament_type, country_code) AS total_level, season, tournament_type, country_code,
       count(*) AS event_count, count(singles_winner_id) AS singles_titles, count(doubles_winner_ids) AS doubles_titles,
       count(DISTINCT singles_winner_id) AS distinct_champions
FROM tournaments
GROUP BY CUBE (season, tournament_type, country_code)
HAVING count(*) > 0
