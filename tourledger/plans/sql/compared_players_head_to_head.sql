-- For every two players charted together, the weeks in which each was ranked ahead.
WITH mentions AS MATERIALIZED {{mentions}},
pairs AS (
    SELECT a.ranking_type, a.player_id AS player_a, b.player_id AS player_b, count(*) AS link_count
    FROM mentions a JOIN mentions b ON a.request_id = b.request_id AND a.player_id < b.player_id GROUP BY ALL),
weeks_of_a AS MATERIALIZED (
    SELECT p.ranking_type, player_a, player_b, week_date, player_rank AS rank_a
    FROM pairs p JOIN rankings a ON a.ranking_type = p.ranking_type AND a.player_id = player_a
    WHERE player_rank IS NOT NULL),
weeks AS (
    SELECT a.*, b.player_rank AS rank_b
    FROM weeks_of_a a
    JOIN rankings b ON b.ranking_type = a.ranking_type AND b.player_id = player_b AND b.week_date = a.week_date
    WHERE b.player_rank IS NOT NULL)
SELECT ranking_type, player_a, player_b, link_count, count(week_date) AS common_weeks,
       count(*) FILTER (rank_a < rank_b) AS a_ahead, count(*) FILTER (rank_a > rank_b) AS b_ahead,
       max(week_date) AS last_common_week
FROM pairs LEFT JOIN weeks USING (ranking_type, player_a, player_b) GROUP BY ALL
