-- Hourly chart views and distinct viewers for each known player.
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, player_id, player_name,
       count(*) AS view_count, count(DISTINCT client_key) AS viewer_count
FROM {{mentions}} JOIN {{requests}} USING (request_id) JOIN players USING (player_id)
GROUP BY ALL
