-- symbol_totals in DuckDB: all-time sums and counts per exact symbol.
SELECT symbol, sum(open) AS sum_open, sum(close) AS sum_close,
       sum(abs(volume)) AS total_volume, count(*) AS tick_count
FROM ticks
GROUP BY symbol
