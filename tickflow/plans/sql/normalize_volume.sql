-- normalize_volume in DuckDB: every tick with its absolute volume.
SELECT symbol, event_time, open, close, high, low, abs(volume) + 0.0 AS volume, arrival_time
FROM ticks
