-- The rankings with a valid date.
SELECT * FROM (SELECT *, {{valid_day: week_date}} AS day FROM rankings) WHERE day IS NOT NULL
