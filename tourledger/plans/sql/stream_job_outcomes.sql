-- Every job's outcome, derived from its log lines as they stream in.
WITH lines AS MATERIALIZED (SELECT DISTINCT *, {{trimmed: line_text}} AS text FROM job_lines),
last_results AS (
    SELECT job_id, arg_max(document, line_no) AS document
    FROM (SELECT *, {{json_object: text}} AS document FROM lines WHERE log_channel = 'stdout')
    WHERE list_contains(json_keys(document), 'ok') GROUP BY ALL),
payloads AS (
    SELECT *, {{json_members: result}} AS counters
    FROM (SELECT *, {{json_object: payload['result']}} AS result
        FROM (SELECT *, {{json_members: document}} AS payload FROM last_results))),
logs AS (
    SELECT job_id, string_agg(line_text, chr(10) ORDER BY line_no) FILTER (log_channel = 'stderr') AS errors,
           string_agg(line_text, chr(10) ORDER BY line_no) FILTER (log_channel = 'stdout') AS output
    FROM lines GROUP BY ALL)
SELECT job_id,
       CASE WHEN completed_at IS NULL THEN 'running'
            WHEN payload['ok']::VARCHAR NOT IN ('false', 'null', '0', '-0', '0.0', '-0.0', '""', '[]', '{}')
                THEN 'completed'
            ELSE 'failed' END AS job_status,
       CASE WHEN job_status = 'completed'
            THEN coalesce({{json_integer: counters['weeks_scraped']}},
                {{json_integer: counters['tournaments_scraped']}},
                          {{json_integer: counters['players_updated']}}) END AS item_count,
       CASE WHEN job_status <> 'failed' THEN NULL
            WHEN document IS NULL THEN 'Scrape subprocess failed: ' || coalesce(
                nullif({{trimmed: errors}}, ''), nullif({{trimmed: output}}, ''),
                'exit ' || coalesce(exit_code::VARCHAR, 'unknown'))
            WHEN json_type(payload['error']) = 'VARCHAR' AND (payload['error'] ->> '$') <> ''
                THEN payload['error'] ->> '$'
            ELSE 'Unknown scrape error' END AS error_text
FROM job_runs LEFT JOIN payloads USING (job_id) LEFT JOIN logs USING (job_id)
