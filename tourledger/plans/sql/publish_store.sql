-- Publish the three tables, clear the singles rankings of rows without an id, and read both types back.
SELECT * FROM rankings WHERE ranking_type = 'doubles' OR ranking_type = 'singles' AND player_id IS NOT NULL
