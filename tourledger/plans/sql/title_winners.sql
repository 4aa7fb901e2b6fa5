-- One row for each singles and doubles winner of each tournament, with display labels.
SELECT season, tournament_type, tournament_name, start_date, ranking_type, player_id, end_date, venue,
       coalesce(nullif(player_name, ''), player_id) AS series_label,
       CASE tournament_type WHEN 'gs' THEN 'Grand Slam' WHEN 'ch' THEN 'Challenger' WHEN 'fu' THEN 'ITF'
            ELSE upper(tournament_type) END AS type_label,
       CASE tournament_type WHEN 'ch' THEN 'Ch' WHEN 'fu' THEN 'ITF' ELSE upper(tournament_type) END AS type_short
FROM {{titles}} LEFT JOIN players USING (player_id)
