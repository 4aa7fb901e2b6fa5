-- The public requests grouped into visits, with the charts and searches in each.
WITH pauses AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
           OVER (PARTITION BY client_key ORDER BY requested_at) AS pause
    FROM {{requests}} WHERE NOT starts_with(url_path, '/admin/')),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY client_key ORDER BY requested_at) AS session_no
    FROM pauses)
SELECT client_key, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS request_count,
       count(*) FILTER (url_path = '/') AS chart_count, count(*) FILTER (url_path = '/players/search') AS search_count
FROM numbered GROUP BY client_key, session_no
