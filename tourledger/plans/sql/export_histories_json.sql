-- Export each player's history as one JSON line, replacing any earlier export, and return the documents.
SELECT ranking_type, player_id, count(*) AS row_count,
       to_json(list(struct_pack(player_id, week_date, ranking_type, player_rank, points, points_move,
                                tournaments_played, dropping, next_best) ORDER BY week_date))::VARCHAR AS history_json
FROM rankings WHERE player_id IS NOT NULL GROUP BY ALL
