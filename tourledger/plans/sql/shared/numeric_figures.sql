-- The statistics of one numeric column.
SELECT count(*) AS row_count, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, median(value) AS median_value
FROM (SELECT $it) AS numbers(value)
