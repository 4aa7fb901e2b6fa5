-- Which seasons and tournament types are complete, and which must still be fetched.
WITH units AS (SELECT range AS season, unnest(['gs', 'atp', 'ch', 'fu']) AS tournament_type FROM range(1990, 2031))
SELECT u.season, u.tournament_type, count(t.season) AS stored_events, count(singles_winner_id) AS with_winner,
       NOT (u.season < 2025 AND with_winner > 0) AS pending
FROM units u LEFT JOIN tournaments t ON t.season = u.season AND t.tournament_type = u.tournament_type
GROUP BY u.season, u.tournament_type
