-- decode_outcome_counts in DuckDB: messages per decode outcome, zero-filled.
WITH m AS (
  SELECT "partition", "offset", decode(value) AS v, "timestamp" AS arrival_time FROM tick_messages
), f AS (
  SELECT *,
    CASE WHEN v IS NOT NULL AND NOT regexp_full_match(v, '\s*') AND json_valid(v) AND json_type(v) = 'OBJECT'
         THEN v END AS obj
  FROM m
), j AS (
  SELECT *,
    CASE
      WHEN v IS NULL THEN 'null_value'
      WHEN regexp_full_match(v, '\s*') THEN 'empty_value'
      WHEN NOT json_valid(v) THEN 'bad_json'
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
  FROM f
)
, o AS (
  SELECT coalesce(reason,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                     AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                THEN 'ok' ELSE 'ok_null_event_time' END) AS outcome
  FROM j
)
SELECT k.outcome, count(o.outcome) AS messages
FROM (VALUES ('ok'), ('ok_null_event_time'), ('null_value'), ('empty_value'), ('bad_json'), ('not_object'),
             ('missing_timestamp'), ('missing_price_data'), ('bad_number')) AS k(outcome)
LEFT JOIN o ON o.outcome = k.outcome
GROUP BY k.outcome
