-- What every logged link ends up showing: players, axis, range, points and title markers.
WITH links AS MATERIALIZED {{parse_share_links}},
selected AS (
    SELECT DISTINCT request_id, ranking_type, axis, metric, player_id, {{born_on}} AS born_on
    FROM (SELECT *, unnest(player_ids) AS player_id FROM links) JOIN players USING (player_id)),
axes AS (
    SELECT request_id, count(*) AS selected_count, bool_or(axis = 'age' AND born_on IS NOT NULL) AS by_age,
           if(by_age, count(born_on), count(*)) AS eligible_count
    FROM selected GROUP BY request_id),
candidates AS MATERIALIZED (
    SELECT request_id, ranking_type, player_id, day, NOT by_age OR day >= born_on AS plotted
    FROM selected JOIN axes USING (request_id) JOIN {{dated}} USING (ranking_type, player_id)
    WHERE if(metric = 'rank', player_rank, points) IS NOT NULL AND (NOT by_age OR born_on IS NOT NULL)),
filled AS (
    SELECT request_id, list(range_name ORDER BY range_no) AS ranges
    FROM (SELECT request_id, max(day) AS last_day FROM candidates GROUP BY ALL) JOIN {{date_ranges}}
        ON last_day >= first_day
    GROUP BY ALL),
charts AS (
    SELECT request_id, title_types, coalesce(selected_count, 0) AS selected_count,
           coalesce(eligible_count, 0) AS eligible_count, if(by_age, 'age', 'date') AS axis_used,
           CASE WHEN by_age THEN 'All' WHEN range_pinned OR list_contains(ranges, date_range) THEN date_range
                ELSE coalesce(ranges[1], 'All') END AS range_used
    FROM links LEFT JOIN axes USING (request_id) LEFT JOIN filled USING (request_id)),
points AS MATERIALIZED (
    SELECT c.*, title_types, lag(day, 1, day - 1) OVER (PARTITION BY request_id, player_id ORDER BY day) AS day_before
    FROM candidates c JOIN charts USING (request_id) JOIN {{date_ranges}} ON range_name = range_used
    WHERE day >= first_day),
markers AS (
    SELECT DISTINCT request_id, player_id, day FROM points JOIN {{titles}} USING (ranking_type, player_id)
    WHERE plotted AND end_day > day_before AND end_day <= day AND list_contains(title_types, tournament_type))
SELECT * EXCLUDE (title_types),
       (SELECT count(*) FROM points p WHERE p.request_id = charts.request_id AND plotted) AS point_count,
       (SELECT count(*) FROM markers m WHERE m.request_id = charts.request_id) AS marker_count
FROM charts
