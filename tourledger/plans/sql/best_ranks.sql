-- Every player's best singles and doubles rank, and the week each was first reached.
WITH best AS (
    SELECT * FROM rankings WHERE player_rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, ranking_type ORDER BY player_rank, week_date) = 1)
SELECT p.player_id, s.player_rank AS best_singles_rank, s.week_date AS best_singles_date,
       d.player_rank AS best_doubles_rank, d.week_date AS best_doubles_date,
       coalesce(s.player_rank, d.player_rank) AS best_rank, coalesce(s.week_date, d.week_date) AS best_rank_date
FROM players p
LEFT JOIN best s ON s.player_id = p.player_id AND s.ranking_type = 'singles'
LEFT JOIN best d ON d.player_id = p.player_id AND d.ranking_type = 'doubles'
