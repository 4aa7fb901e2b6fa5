-- How well some columns of some rows are filled.
SELECT column_name, row_count, filled_count, coalesce(100 * filled_count / nullif(row_count, 0), 0) AS filled_pct
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT $it))
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_count)
