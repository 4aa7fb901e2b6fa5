-- The ranking history after the ranking feed has streamed into it.
SELECT * EXCLUDE (is_new)
FROM (SELECT *, false AS is_new FROM rankings UNION ALL BY NAME SELECT *, true AS is_new FROM {{newest_rankings}})
QUALIFY row_number() OVER (PARTITION BY ranking_type, week_date, player_id ORDER BY is_new DESC) = 1
