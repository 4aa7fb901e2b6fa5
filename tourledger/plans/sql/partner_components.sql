-- Doubles champions grouped into circles that are connected by titles won together.
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT player_a, player_b FROM {{teammates}}),
-- The least id of a circle is less than all its partners, so only such players need to spread theirs.
reach(circle_id, player_id) AS (
    SELECT player_a, player_a FROM links GROUP BY player_a HAVING min(player_b) = player_a
    UNION
    SELECT circle_id, player_b FROM reach JOIN links ON player_a = player_id WHERE player_b > circle_id)
SELECT player_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size,
       (SELECT count(*) - 1 FROM links WHERE player_a = player_id) AS partner_count
FROM (SELECT player_id, min(circle_id) AS circle_id FROM reach GROUP BY ALL)
