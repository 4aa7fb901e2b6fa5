-- Every two members of each doubles team, and each member with themselves.
WITH members AS (
    SELECT *, dense_rank() OVER (ORDER BY season, tournament_type, tournament_name, start_date) AS event_no
    FROM {{titles}} WHERE ranking_type = 'doubles')
SELECT a.season, a.tournament_type, a.tier, a.player_id AS player_a, b.player_id AS player_b
FROM members a JOIN members b USING (event_no)
