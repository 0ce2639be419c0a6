-- Every record of the tick topic with key and value as text (DuckDB).
SELECT "partition", "offset", topic, decode("key") AS "key", decode(value) AS value, "timestamp" AS arrival_time
FROM tick_messages
