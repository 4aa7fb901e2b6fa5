-- A JSON value if it is an integer.
CASE WHEN json_type($it) IN ('BIGINT', 'UBIGINT') THEN try_cast($it AS BIGINT) END
