-- project_volume in DuckDB: symbol, absolute volume and event time.
SELECT symbol, abs(volume) + 0.0 AS volume, event_time
FROM ticks
