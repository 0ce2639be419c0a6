-- assign_event_time in DuckDB: strict yyyy-M-d H:m:s text read as UTC, else null.
SELECT symbol, "timestamp",
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN timezone('UTC', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) END AS event_time
FROM landed_ticks
