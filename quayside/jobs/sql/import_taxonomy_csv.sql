SELECT * EXCLUDE (namespace_prefix, arrival)
FROM sound_calls
QUALIFY arrival = min(arrival) OVER (PARTITION BY target_table, name)
