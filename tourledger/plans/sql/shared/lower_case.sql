-- DuckDB maps letter by letter; Unicode's full rules also keep the dot of a capital I and use a final sigma.
lower(regexp_replace(replace($it, chr(304), 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
