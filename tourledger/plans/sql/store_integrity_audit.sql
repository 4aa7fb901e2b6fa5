-- Count the stored rows that charts silently lose, and write their keys for repair.
WITH ranking_rules AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (player_id IS NULL) AS ranking_no_id,
           count(player_id) FILTER (player_name IS NULL) AS ranking_unknown_player,
           count(*) FILTER ({{valid_day: week_date}} IS NULL) AS ranking_bad_date,
           count(*) FILTER (player_rank IS NULL OR points IS NULL) AS ranking_missing_metric
    FROM rankings LEFT JOIN players USING (player_id)),
player_rules AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (NOT EXISTS (SELECT 1 FROM rankings r WHERE r.player_id = players.player_id))
               AS player_never_ranked,
           count(birthdate) FILTER ({{born_on}} IS NULL) AS player_bad_birthdate
    FROM players),
tournament_rules AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER ({{valid_day: start_date}} IS NULL OR {{valid_day: end_date}} IS NULL)
               AS tournament_bad_date,
           count(*) FILTER ({{valid_day: end_date}} < {{valid_day: start_date}}) AS tournament_reversed,
           (SELECT count(DISTINCT (season, tournament_type, tournament_name, start_date))
            FROM {{titles}} ANTI JOIN players USING (player_id)) AS tournament_unknown_winner
    FROM tournaments)
SELECT rule_name, checked_rows, bad_rows
FROM (UNPIVOT (FROM ranking_rules UNION ALL BY NAME FROM player_rules UNION ALL BY NAME FROM tournament_rules)
      ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE bad_rows)
