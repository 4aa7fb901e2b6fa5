-- A player's day of birth, if it is valid.
{{valid_day: replace(regexp_extract(birthdate, '^[\pZ\t-\r\x{85}]*([0-9/-]+)[\pZ\t-\r\x{85}]*$', 1), '/', '-')}}
