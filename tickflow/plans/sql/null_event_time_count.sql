-- null_event_time_count in DuckDB: ticks and ticks without event time per symbol.
SELECT symbol, count(*) AS tick_count, count(*) FILTER (WHERE event_time IS NULL) AS null_event_time
FROM ticks
GROUP BY symbol
