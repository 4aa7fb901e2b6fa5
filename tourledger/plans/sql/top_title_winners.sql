-- The ten most frequent singles champions.
SELECT row_number() OVER (ORDER BY count(*) DESC, singles_winner_id, singles_winner_name NULLS FIRST) AS place,
       singles_winner_id AS player_id,
       coalesce(nullif(singles_winner_name, ''), 'ID: ' || singles_winner_id) AS display_name,
       count(*) AS title_count
FROM tournaments WHERE singles_winner_id IS NOT NULL
GROUP BY singles_winner_id, singles_winner_name QUALIFY place <= 10
