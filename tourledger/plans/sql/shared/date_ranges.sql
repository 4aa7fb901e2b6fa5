-- The first day of each chart range at the standard time.
SELECT * FROM (VALUES (1, 'YTD', DATE '2025-01-01'), (2, '1Y', DATE '2024-07-02'), (3, '3Y', DATE '2022-07-02'),
                      (4, '5Y', DATE '2020-07-02'), (5, 'All', DATE '1970-01-01'))
                          AS ranges(range_no, range_name, first_day)
