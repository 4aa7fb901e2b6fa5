-- Each winner of each tournament.
SELECT *, {{valid_day: end_date}} AS end_day, list_position(['gs', 'atp', 'ch', 'fu'], tournament_type) AS tier
FROM (SELECT *, 'singles' AS ranking_type, singles_winner_id AS player_id FROM tournaments WHERE singles_winner_id <> ''
      UNION
      SELECT *, 'doubles', unnest({{pieces: doubles_winner_ids}}) FROM tournaments)
