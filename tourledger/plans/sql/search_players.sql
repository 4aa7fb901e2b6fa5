-- The players whose name matches a regular expression, whatever the case.
SELECT * FROM players WHERE regexp_matches(lower(player_name), '^(tor|él)|vund$')
