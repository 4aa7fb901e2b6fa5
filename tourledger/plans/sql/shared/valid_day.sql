-- A text as a day, if it is a real one written YYYY-MM-DD.
CASE WHEN regexp_full_match($it, '\d{4}-\d\d-\d\d') AND $it >= '0001' THEN try_cast($it AS DATE) END
