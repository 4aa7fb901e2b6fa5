-- A text as JSON if it is an object.
CASE WHEN json_valid($it) THEN CASE WHEN json_type($it) = 'OBJECT' THEN $it::JSON END END
