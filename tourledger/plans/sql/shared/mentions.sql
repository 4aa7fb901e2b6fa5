-- Each distinct id of each chart link.
SELECT DISTINCT * FROM (SELECT request_id, ranking_type, unnest(player_ids) AS player_id FROM {{parse_share_links}})
