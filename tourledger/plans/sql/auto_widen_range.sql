-- Each player's chart points in every date range, and the range their chart opens with.
WITH lines AS (
    SELECT *, unnest(['rank', 'points']) AS metric
    FROM (SELECT player_id, unnest(['singles', 'doubles']) AS ranking_type FROM players)),
counts AS (
    SELECT l.player_id, l.ranking_type, metric,
           count(*) FILTER (day >= DATE '2025-01-01') AS count_ytd,
           count(*) FILTER (day >= DATE '2024-07-02') AS count_1y,
           count(*) FILTER (day >= DATE '2022-07-02') AS count_3y,
           count(*) FILTER (day >= DATE '2020-07-02') AS count_5y,
           count(*) FILTER (day >= DATE '1970-01-01') AS count_all
    FROM lines l
    LEFT JOIN {{dated}} r ON r.player_id = l.player_id AND r.ranking_type = l.ranking_type
        AND if(metric = 'rank', player_rank, points) IS NOT NULL
    GROUP BY ALL)
SELECT *, CASE WHEN count_1y > 0 THEN '1Y' WHEN count_3y > 0 THEN '3Y' WHEN count_5y > 0 THEN '5Y'
       ELSE 'All' END AS range_used
FROM counts
