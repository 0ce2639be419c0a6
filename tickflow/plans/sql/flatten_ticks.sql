-- flatten_ticks in DuckDB: landed records with non-null priceData, fields lifted, nulls as 0.0.
SELECT symbol, "timestamp",
       coalesce(priceData.open, 0.0) AS open, coalesce(priceData.close, 0.0) AS close,
       coalesce(priceData.high, 0.0) AS high, coalesce(priceData.low, 0.0) AS low,
       coalesce(priceData.volume, 0.0) AS volume
FROM landed_ticks
WHERE priceData IS NOT NULL
