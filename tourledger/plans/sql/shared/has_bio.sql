-- Whether a player has any core bio field.
coalesce(birthdate, weight_kg::VARCHAR, height_cm::VARCHAR, country, handedness) IS NOT NULL
