-- gain_loss_average in DuckDB: per-symbol aggregates over event_time windows of 600000000 microseconds, sliding every 300000000.
WITH t AS (
  SELECT *, epoch_us(event_time) AS us FROM ticks WHERE event_time IS NOT NULL
), w AS (
  SELECT t.*, (us // 300000000 - hop) * 300000000 AS ws
  FROM t CROSS JOIN (VALUES (0), (1)) AS hops(hop)
)
SELECT to_timestamp(ws // 1000000) AS window_start,
       to_timestamp((ws + 600000000) // 1000000) AS window_end,
       symbol,
       avg(close - open) AS avg_gain_loss
FROM w
GROUP BY ws, symbol
