-- Every stored list's size, and whether it looks cut short.
SELECT ranking_type, week_date, count(*) AS row_count,
       median(count(*)) OVER (PARTITION BY ranking_type ORDER BY week_date
                              ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE CURRENT ROW) AS typical_count,
       coalesce(2 * row_count < typical_count, false) AS suspect
FROM {{dated}} GROUP BY ranking_type, week_date
