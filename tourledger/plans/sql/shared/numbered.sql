-- The dated rankings with the number of their list.
SELECT *, dense_rank() OVER (PARTITION BY ranking_type ORDER BY day) AS list_no,
       max(week_date) OVER (PARTITION BY ranking_type) AS last_list
FROM {{dated}}
