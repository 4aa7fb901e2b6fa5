-- Each typed feed row with its fetch time.
SELECT * FROM {{normalize_ranking_rows}} JOIN (SELECT DISTINCT row_id, fetched_at FROM ranking_feed) USING (row_id)
