-- event_time_volume in DuckDB: per-symbol aggregates over event_time windows of 120000000 microseconds.
WITH t AS (
  SELECT *, epoch_us(event_time) AS us FROM ticks WHERE event_time IS NOT NULL
), w AS (
  SELECT t.*, (us // 120000000) * 120000000 AS ws FROM t
)
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 120000000) // 1000000) AS window_end,
       symbol,
       sum(abs(volume)) AS total_volume
FROM w
GROUP BY ws, symbol
