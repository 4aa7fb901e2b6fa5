-- Each singles title of the event feed, marked on its winner's next week in the ranking feed.
WITH ranks AS (
    SELECT *, {{valid_day: week_date}} AS day FROM {{newest_rankings}}
    WHERE ranking_type = 'singles' AND player_rank IS NOT NULL),
won AS (SELECT *, {{valid_day: end_date}} AS end_day FROM {{newest_events}} WHERE singles_winner_id IS NOT NULL)
SELECT season, tournament_type, tournament_name, start_date, end_date, singles_winner_id AS player_id,
       min(week_date) AS week_date, arg_min(player_rank, day) AS player_rank
FROM won LEFT JOIN ranks ON ranks.player_id = singles_winner_id AND day - end_day BETWEEN 0 AND 28
WHERE end_day IS NOT NULL GROUP BY ALL
