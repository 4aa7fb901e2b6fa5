-- Scraped ranking cells as typed rows, with the player's id and slug taken from the link.
SELECT DISTINCT row_id, {{link_id: player_href}} AS player_id, week_date, ranking_type,
       try_cast(regexp_extract(replace(rank_text, 'T', ''), '^\d+$') AS BIGINT) AS player_rank,
       {{cell_number: points_text}} AS points,
       {{cell_number: move_text}} AS points_move,
       {{cell_number: played_text}} AS tournaments_played,
       {{cell_number: dropping_text}} AS dropping,
       {{cell_number: next_best_text}} AS next_best,
       nullif(player_name, '') AS player_name,
       nullif(regexp_extract(player_href, '/players/([^/]+)/[^/]+/', 1), '') AS player_slug
FROM ranking_feed
