-- arrival_time_windows in DuckDB: per-symbol aggregates over arrival_time windows of 60000000 microseconds.
WITH t AS (
  SELECT *, epoch_us(arrival_time) AS us FROM ticks WHERE arrival_time IS NOT NULL
), w AS (
  SELECT t.*, (us // 60000000) * 60000000 AS ws FROM t
)
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 60000000) // 1000000) AS window_end,
       symbol,
       sum(open) AS sum_open, sum(close) AS sum_close, sum(abs(volume)) AS total_volume, count(*) AS tick_count
FROM w
GROUP BY ws, symbol
