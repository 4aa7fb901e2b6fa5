-- Upsert the event feed into the tournaments, and return the saved table with each row's change.
WITH incoming AS MATERIALIZED (SELECT *, (season, tournament_type, tournament_name, start_date) AS key
    FROM {{newest_events}}),
stored AS (SELECT *, (season, tournament_type, tournament_name, start_date) AS key FROM tournaments)
SELECT n.* EXCLUDE (key),
       CASE WHEN o.season IS NULL THEN 'inserted' WHEN n IS DISTINCT
       FROM o THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM incoming n LEFT JOIN stored o ON n.key IS NOT DISTINCT FROM o.key
UNION ALL
SELECT o.* EXCLUDE (key), 'kept' FROM stored o ANTI JOIN incoming n ON n.key IS NOT DISTINCT FROM o.key
