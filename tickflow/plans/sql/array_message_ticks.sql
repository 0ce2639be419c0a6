-- Flat ticks of the valid object elements of array messages (DuckDB).
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v, "timestamp" AS arrival_time FROM tick_array_messages
), a AS (
  SELECT * FROM m
  WHERE v IS NOT NULL AND NOT regexp_full_match(v, '\s*') AND json_valid(v) AND json_type(v) = 'ARRAY'
), e AS (
  SELECT "partition", "offset", arrival_time, CAST(i AS INTEGER) AS element_index,
         json_extract(v, '$[' || i || ']') AS element
  FROM a, LATERAL (SELECT unnest(range(CAST(json_array_length(v) AS BIGINT))) AS i)
), o AS (
  SELECT *, CASE WHEN json_type(element) = 'OBJECT' THEN CAST(element AS VARCHAR) END AS obj FROM e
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
SELECT "partition", "offset", element_index, symbol, event_time, open, close, high, low,
       abs(volume) + 0.0 AS volume, arrival_time
FROM t
