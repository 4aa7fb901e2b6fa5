-- Two digits for the name of a month.
lpad(coalesce(list_position(list_transform(range(1, 13), lambda m: monthname(make_date(2000, m, 1))), $it), 1)::VARCHAR,
    2, '0')
