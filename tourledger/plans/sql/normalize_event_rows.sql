-- Scraped events as tournament rows, with dates parsed and winners' ids taken from the links.
WITH events AS (
    SELECT DISTINCT *, trim(regexp_replace(date_text, '[\pZ\t-\r\x{85}]+', ' ', 'g')) AS span FROM event_feed),
-- The two shorter spellings are first rewritten as the longest.
spelled_out AS (
    SELECT *, regexp_replace(regexp_replace(span,
               '^(\d+) ?- ?(\d+) ([A-Za-z]+),? (\d{4})', '\1 \3 \4-\2 \3 \4'),
               '^(\d+) ([A-Za-z]+) ?- ?(\d+) ([A-Za-z]+),? (\d{4})', '\1 \2 \5-\3 \4 \5') AS long_span
    FROM events),
parts AS (
    SELECT *, regexp_extract(long_span, '^(\d+) ([A-Za-z]+),? (\d{4}) ?- ?(\d+) ([A-Za-z]+),? (\d{4})',
                             ['d1', 'm1', 'y1', 'd2', 'm2', 'y2']) AS s
    FROM spelled_out)
SELECT row_id, season, tournament_type, tournament_name, venue, country_code,
       nullif(s.y1, '') || '-' || {{month_number: s.m1}} || if(length(s.d1) = 1, '-0', '-') || s.d1 AS start_date,
       nullif(s.y2, '') || '-' || {{month_number: s.m2}} || if(length(s.d2) = 1, '-0', '-') || s.d2 AS end_date,
       {{link_id: singles_href}} AS singles_winner_id,
       singles_name AS singles_winner_name,
       nullif(array_to_string(list_transform(doubles_hrefs, lambda href: {{link_id: href}}), ','), '')
           AS doubles_winner_ids,
       nullif(array_to_string(doubles_names, ','), '') AS doubles_winner_names
FROM parts
WHERE singles_winner_id IS NOT NULL OR len(doubles_hrefs) > 0
