-- late_tick_counts in DuckDB: arrival lag in seconds per symbol.
WITH t AS (
  SELECT symbol, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM ticks WHERE event_time IS NOT NULL
)
SELECT symbol, count(*) AS tick_count, count(*) FILTER (WHERE lag > 60) AS late_count,
       max(lag) AS max_lag_seconds, min(lag) AS min_lag_seconds
FROM t
GROUP BY symbol
