-- A count as a rounded percentage of all rows.
coalesce(round_even(1000 * $it / nullif(count(*), 0), 0) / 10, 0)
