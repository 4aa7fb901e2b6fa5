-- Each parsed bio attempt with its time.
SELECT *, strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%dT%H:%M:%S.%f') AS attempted_at
FROM {{parse_bio_fields}} JOIN (SELECT DISTINCT row_id, fetched_at FROM bio_feed) USING (row_id)
