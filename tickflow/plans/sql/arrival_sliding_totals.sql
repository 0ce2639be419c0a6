-- arrival_sliding_totals in DuckDB: per-symbol aggregates over arrival_time windows of 600000000 microseconds, sliding every 300000000.
WITH t AS (
  SELECT *, epoch_us(arrival_time) AS us FROM ticks WHERE arrival_time IS NOT NULL
), w AS (
  SELECT t.*, (us // 300000000 - hop) * 300000000 AS ws
  FROM t CROSS JOIN (VALUES (0), (1)) AS hops(hop)
)
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 600000000) // 1000000) AS window_end,
       symbol,
       sum(open) AS sum_open, sum(close) AS sum_close, sum(abs(volume)) AS total_volume, count(*) AS tick_count, sum(close) / count(*) AS sma, (sum(close) - sum(open)) / count(*) AS avg_gain_loss
FROM w
GROUP BY ws, symbol
