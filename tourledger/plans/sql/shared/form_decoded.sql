-- Each token is plain text, or the longest run of escapes that could begin one UTF-8 character.
coalesce(array_to_string(list_transform(
    regexp_extract_all(replace($it, '+', ' '),
        '(?i)%(?:C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]'
        || '|%E(?:0%[AB]|D%[89]|[1-9A-CEF]%[89AB])[0-9A-F](?:%[89AB][0-9A-F])?'
        || '|%F(?:0%[9AB]|4%8|[1-3]%[89AB])[0-9A-F](?:%[89AB][0-9A-F]){0,2}'
        || '|%[0-9A-F]{2}|[^%]+|%'),
    lambda token: CASE WHEN regexp_matches(token, '^%.') THEN coalesce(try(url_decode(token)), chr(65533))
                       ELSE token END), ''), '')
