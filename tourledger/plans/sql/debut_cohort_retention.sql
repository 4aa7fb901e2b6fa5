-- How many of each year's newcomers are still ranked later, and how many reach the top 100.
WITH careers AS (
    SELECT ranking_type, min(year(day)) AS debut_season, list(DISTINCT year(day)) AS seasons,
           min(year(day)) FILTER (player_rank <= 100) AS breakthrough,
           max(max(year(day))) OVER (PARTITION BY ranking_type) AS last_season
    FROM {{ranked}} GROUP BY ranking_type, player_id)
SELECT ranking_type, debut_season, season - debut_season AS years_since, count(*) AS cohort_size,
       count(*) FILTER (list_contains(seasons, season)) AS active_count, active_count / cohort_size AS active_share,
       count(*) FILTER (breakthrough <= season) AS reached_top_100
FROM (SELECT *, unnest(range(debut_season, last_season + 1)) AS season FROM careers)
GROUP BY ranking_type, debut_season, season
