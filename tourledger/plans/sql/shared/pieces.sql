-- The trimmed, non-empty pieces of a comma-separated list.
list_filter(list_transform(string_split($it, ','), lambda raw: {{trimmed: raw}}), lambda piece: piece <> '')
