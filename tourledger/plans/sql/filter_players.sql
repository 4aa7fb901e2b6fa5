-- Three listings of players: by a country pattern, with a bio, and without one.
SELECT 'country' AS listing, * FROM players WHERE regexp_matches(lower(country), 'mark$|ünia')
UNION ALL
SELECT if({{has_bio}}, 'with_bio', 'without_bio'), * FROM players
