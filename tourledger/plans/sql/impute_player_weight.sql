-- Missing or implausible weights estimated from height, by a line fitted to the complete bios.
WITH measured AS (
    SELECT player_id, height_cm, weight_kg, if(weight_kg BETWEEN 40 AND 150, weight_kg, NULL) AS plausible_kg
    FROM players WHERE height_cm BETWEEN 140 AND 230),
line AS (
    SELECT avg(height_cm) AS mean_cm, avg(weight_kg) AS mean_kg,
           coalesce(covar_pop(weight_kg, height_cm) / nullif(var_pop(height_cm), 0), 0) AS slope
    FROM measured WHERE plausible_kg IS NOT NULL)
SELECT player_id, height_cm, weight_kg, mean_kg + slope * (height_cm - mean_cm) AS predicted_kg,
       plausible_kg IS NULL AS imputed, coalesce(plausible_kg, predicted_kg) AS final_kg
FROM measured, line
