-- Each event's newest feed row.
SELECT * EXCLUDE (row_id, fetched_at)
FROM {{normalize_event_rows}} JOIN (SELECT DISTINCT row_id, fetched_at FROM event_feed) USING (row_id)
QUALIFY row_number() OVER (
    PARTITION BY season, tournament_type, tournament_name, start_date ORDER BY fetched_at DESC, row_id DESC) = 1
