-- The player id in a link.
nullif(regexp_extract($it, '/players/[^/]+/([^/]+)/', 1), '')
