-- Of repeated members the last counts.
SELECT map(list(key), list(value)) FROM (SELECT key, arg_max_null(value, id) AS value FROM json_each($it) GROUP BY key)
