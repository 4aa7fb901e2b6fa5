-- The stored row has no fetched_at, so it comes before every attempt.
SELECT player_id,
       any_value(COLUMNS('^(player_name|player_slug|birth.*|.*_kg|.*_cm|turned_pro|country|handedness|backhand|coach)$')
                 ORDER BY fetched_at NULLS FIRST, row_id),
       coalesce(max(attempted_at), max(scrape_attempted_at)) AS scrape_attempted_at
FROM (SELECT * FROM players UNION ALL BY NAME SELECT * FROM {{bio_attempts}} SEMI JOIN players USING (player_id))
GROUP BY player_id
