-- Volume per symbol over disjoint 10-minute arrival-time windows of the valid tick messages, with report lines (DuckDB).
-- Volumes are whole numbers, so totals are exact and their JVM-style text is stated
-- directly: plain below 10^7, one digit, a point and an exponent above.
WITH src AS (
  WITH m AS (
    SELECT "partition", "offset", decode(value) AS v, "timestamp" AS arrival_time FROM tick_messages
  ), o AS (
    SELECT *,
      CASE WHEN v IS NOT NULL AND NOT regexp_full_match(v, '\s*') AND json_valid(v) AND json_type(v) = 'OBJECT'
           THEN v END AS obj
    FROM m
    WHERE v IS NOT NULL AND NOT regexp_full_match(v, '\s*') AND json_valid(v)
  ),
  j AS (
    SELECT *,
      CASE
        WHEN obj IS NULL THEN 'not_object'
        WHEN coalesce(json_type(obj, '$.timestamp'), 'NULL') = 'NULL' THEN 'missing_timestamp'
        WHEN coalesce(json_type(obj, '$.priceData'), 'NULL') <> 'OBJECT' THEN 'missing_price_data'
        WHEN list_bool_or([
               coalesce(json_type(obj, '$.priceData.' || f), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND NOT (json_type(obj, '$.priceData.' || f) = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(obj, '$.priceData.' || f),
                                              '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
               FOR f IN ['open', 'close', 'high', 'low', 'volume']]) THEN 'bad_number'
      END AS reason,
      json_extract_string(obj, '$.symbol') AS symbol,
      json_extract_string(obj, '$.timestamp') AS ts_text,
      coalesce(TRY_CAST(json_extract_string(obj, '$.priceData.open') AS DOUBLE), 0.0) AS open,
      coalesce(TRY_CAST(json_extract_string(obj, '$.priceData.close') AS DOUBLE), 0.0) AS close,
      coalesce(TRY_CAST(json_extract_string(obj, '$.priceData.high') AS DOUBLE), 0.0) AS high,
      coalesce(TRY_CAST(json_extract_string(obj, '$.priceData.low') AS DOUBLE), 0.0) AS low,
      coalesce(TRY_CAST(json_extract_string(obj, '$.priceData.volume') AS DOUBLE), 0.0) AS volume
    FROM o
  ), t AS (
    SELECT *,
      CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
           THEN timezone('UTC', try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) END AS event_time
    FROM j WHERE reason IS NULL
  )
  SELECT "partition", "offset", symbol, event_time, open, close, high, low, abs(volume) + 0.0 AS volume, arrival_time
  FROM t
), w AS (
  SELECT symbol, volume, (epoch_us(arrival_time) // 600000000) * 600000000 AS ws
  FROM src WHERE arrival_time IS NOT NULL
), v AS (
  SELECT ws, symbol, sum(abs(volume)) AS total_volume FROM w GROUP BY ws, symbol
)
SELECT to_timestamp(ws // 1000000) AS window_start, to_timestamp((ws + 600000000) // 1000000) AS window_end,
       symbol, total_volume,
       'Volume for last 10 mins window ==>' || coalesce(symbol, 'null') || ' = ' ||
       CASE WHEN total_volume = 0 THEN '0.0'
            WHEN abs(total_volume) < 10000000 THEN CAST(total_volume AS VARCHAR)
            ELSE (CASE WHEN total_volume < 0 THEN '-' ELSE '' END)
                 || left(rtrim(CAST(CAST(abs(total_volume) AS HUGEINT) AS VARCHAR), '0'), 1) || '.'
                 || coalesce(nullif(substr(rtrim(CAST(CAST(abs(total_volume) AS HUGEINT) AS VARCHAR), '0'), 2), ''), '0')
                 || 'E' || CAST(length(CAST(CAST(abs(total_volume) AS HUGEINT) AS VARCHAR)) - 1 AS VARCHAR)
       END AS line
FROM v
