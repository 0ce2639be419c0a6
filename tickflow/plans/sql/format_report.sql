-- format_report in DuckDB: the 10-minute volume report line per window and symbol.
-- Volumes are whole numbers, so their JVM-style text is stated directly: plain below 10^7,
-- one digit, a point and an exponent above.
WITH v AS (
  SELECT (epoch_us(event_time) // 600000000) * 600000000 AS ws, symbol, sum(abs(volume)) AS total_volume
  FROM ticks WHERE event_time IS NOT NULL
  GROUP BY ws, symbol
)
SELECT to_timestamp(ws // 1000000) AS window_start, symbol,
       'Volume for last 10 mins window ==>' || coalesce(symbol, 'null') || ' = ' ||
       CASE WHEN total_volume = 0 THEN '0.0'
            WHEN abs(total_volume) < 10000000 THEN CAST(total_volume AS VARCHAR)
            ELSE (CASE WHEN total_volume < 0 THEN '-' ELSE '' END)
                 || left(rtrim(CAST(CAST(abs(total_volume) AS HUGEINT) AS VARCHAR), '0'), 1) || '.'
                 || coalesce(nullif(substr(rtrim(CAST(CAST(abs(total_volume) AS HUGEINT) AS VARCHAR), '0'), 2), ''), '0')
                 || 'E' || CAST(length(CAST(CAST(abs(total_volume) AS HUGEINT) AS VARCHAR)) - 1 AS VARCHAR)
       END AS line
FROM v
