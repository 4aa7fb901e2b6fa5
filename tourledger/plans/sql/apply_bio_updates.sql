-- Merge the bio feed into the players, filling only nulls, and return the saved table.
WITH newest AS (
    SELECT * FROM {{bio_attempts}}
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, row_id DESC) = 1),
merged AS (
    SELECT p.player_id, p.player_name, p.player_slug, coalesce(p.birthdate, n.birthdate) AS birthdate,
           coalesce(p.weight_kg, n.weight_kg) AS weight_kg, coalesce(p.height_cm, n.height_cm) AS height_cm,
           coalesce(p.turned_pro, n.turned_pro) AS turned_pro, coalesce(p.country, n.country) AS country,
           coalesce(p.birthplace, n.birthplace) AS birthplace, coalesce(p.handedness, n.handedness) AS handedness,
           coalesce(p.backhand, n.backhand) AS backhand, coalesce(p.coach, n.coach) AS coach,
           coalesce(n.attempted_at, p.scrape_attempted_at) AS scrape_attempted_at
    FROM players p LEFT JOIN newest n USING (player_id)),
filled AS (
    SELECT player_id, sum(sign * (list_count([birthdate, country, birthplace, handedness, backhand, coach])
                                  + list_count([weight_kg, height_cm, turned_pro])))::BIGINT AS fields_filled
    FROM (SELECT *, 1 AS sign FROM merged UNION ALL BY NAME SELECT *, -1 AS sign FROM players)
    GROUP BY ALL)
SELECT * FROM merged JOIN filled USING (player_id)
