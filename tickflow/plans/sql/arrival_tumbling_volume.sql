-- arrival_tumbling_volume in DuckDB: per-symbol aggregates over arrival_time windows of 600000000 microseconds.
WITH t AS (
  SELECT *, epoch_us(arrival_time) AS us FROM ticks WHERE arrival_time IS NOT NULL
), w AS (
  SELECT t.*, (us // 600000000) * 600000000 AS ws FROM t
)
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 600000000) // 1000000) AS window_end,
       symbol,
       sum(abs(volume)) AS total_volume, count(*) AS tick_count
FROM w
GROUP BY ws, symbol
