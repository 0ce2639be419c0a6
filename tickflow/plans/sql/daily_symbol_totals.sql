-- daily_symbol_totals in DuckDB: per-symbol aggregates over event_time windows of 86400000000 microseconds.
WITH t AS (
  SELECT *, epoch_us(event_time) AS us FROM ticks WHERE event_time IS NOT NULL
), w AS (
  SELECT t.*, (us // 86400000000) * 86400000000 AS ws FROM t
)
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 86400000000) // 1000000) AS window_end,
       symbol,
       sum(open) AS sum_open, sum(close) AS sum_close, sum(abs(volume)) AS total_volume, count(*) AS tick_count, sum(close) / count(*) AS sma
FROM w
GROUP BY ws, symbol
