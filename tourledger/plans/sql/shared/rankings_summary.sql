-- The summary of one ranking type.
SELECT 'rankings_' || $it AS dataset, count(*) AS row_count, count(DISTINCT [player_id]) AS unique_players,
       count(DISTINCT week_date) AS unique_weeks, min(week_date) || ' to ' || max(week_date) AS date_range,
       max(week_date) AS latest_date, DATE '2025-07-01' - {{valid_day: left(latest_date, 10)}} AS stale_days,
       CASE WHEN stale_days > 14 THEN 'danger' WHEN stale_days > 7 THEN 'warn' END AS stale_class
FROM rankings WHERE ranking_type = $it
