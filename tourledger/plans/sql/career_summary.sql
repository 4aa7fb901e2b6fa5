-- One line per career: span, peak, weeks at the top, age at the peak and titles won.
WITH careers AS (
    SELECT ranking_type, player_id, min(week_date) AS first_week, max(week_date) AS last_week, count(*) AS weeks_ranked,
           count(*) FILTER (player_rank = 1) AS weeks_at_one, count(*) FILTER (player_rank <= 10) AS weeks_top_ten,
           min(player_rank) AS best_rank, first(week_date ORDER BY player_rank, day) AS best_week,
           max(points) AS peak_points
    FROM {{ranked}} GROUP BY ALL)
SELECT c.*, CASE WHEN best_week::DATE >= {{born_on}}
       THEN (best_week::DATE - {{born_on}}) / 365.25::DOUBLE END AS age_at_best,
       (SELECT count(*) FROM {{titles}} t WHERE t.ranking_type = c.ranking_type AND t.player_id = c.player_id)
           AS title_count
FROM careers c LEFT JOIN players USING (player_id)
