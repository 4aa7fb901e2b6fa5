-- The number in a table cell.
try_cast(regexp_extract(regexp_replace({{trimmed: $it}}, '[,T]', '', 'g'), '^[+-]?\d+$') AS BIGINT)
