-- Each attempt to read a bio as one typed row, with units converted and an outcome.
WITH texts AS (
    SELECT DISTINCT row_id, player_id, bio_items, {{last_item: 'Weight'}} AS weight, {{last_item: 'Height'}} AS height,
           {{last_item: 'Country'}} AS nation, {{last_item: 'Plays'}} AS plays
    FROM bio_feed)
SELECT row_id, player_id,
       nullif(regexp_extract({{last_item: 'Age', 'DOB'}}, '\d{4}/\d\d/\d\d'), '') AS birthdate,
       if(regexp_matches(weight, '\(\d+kg\)'), try_cast(regexp_extract(weight, '\((\d+)kg\)', 1) AS BIGINT),
          try_cast(round_even(try_cast(regexp_extract(weight, '(\d+)[\pZ\t-\r\x{85}]*lbs', 1) AS DOUBLE) * 453592 / 1e6,
              0)
                   AS BIGINT)) AS weight_kg,
       if(regexp_matches(height, '\(\d+cm\)'), try_cast(regexp_extract(height, '\((\d+)cm\)', 1) AS BIGINT),
          try_cast(round_even((try_cast(regexp_extract(height, '(\d+)''(\d+)"', 1) AS DOUBLE) * 12
                               + try_cast(regexp_extract(height, '(\d+)''(\d+)"', 2) AS DOUBLE)) * 254 / 100, 0)
                   AS BIGINT)) AS height_cm,
       try_cast(regexp_extract({{last_item: 'Turned pro'}}, '^\d+$') AS BIGINT) AS turned_pro,
       nullif({{trimmed: split_part(nation, chr(10), 1)}}, '') AS country,
       nullif({{last_item: 'Birthplace'}}, '') AS birthplace,
       CASE WHEN plays LIKE '%Right-Handed%' THEN 'Right-Handed' WHEN plays LIKE '%Left-Handed%'
           THEN 'Left-Handed' END AS handedness,
       CASE WHEN plays LIKE '%Two-Handed Backhand%' THEN 'Two-Handed'
            WHEN plays LIKE '%One-Handed Backhand%' THEN 'One-Handed' END AS backhand,
       nullif({{last_item: 'Coach'}}, '') AS coach,
       CASE WHEN bio_items IS NULL THEN 'failed'
            WHEN list_has_any(list_transform(bio_items, lambda item: item.item_label),
                              ['Age', 'DOB', 'Weight', 'Height', 'Turned pro', 'Country', 'Birthplace', 'Plays',
                              'Coach'])
            THEN 'ok' ELSE 'empty' END AS outcome
FROM texts
