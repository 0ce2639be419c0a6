-- Landed nested ticks as flat ticks: rows with null timestamp or priceData left out (DuckDB).
SELECT symbol,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN timezone('UTC', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) END AS event_time,
       coalesce(priceData.open, 0.0) AS open, coalesce(priceData.close, 0.0) AS close,
       coalesce(priceData.high, 0.0) AS high, coalesce(priceData.low, 0.0) AS low,
       abs(coalesce(priceData.volume, 0.0)) + 0.0 AS volume
FROM landed_ticks
WHERE "timestamp" IS NOT NULL AND priceData IS NOT NULL
