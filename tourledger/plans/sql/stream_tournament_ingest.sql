-- The tournaments after the event feed has streamed into them.
SELECT * EXCLUDE (merge_action) FROM {{upsert_tournaments}}
