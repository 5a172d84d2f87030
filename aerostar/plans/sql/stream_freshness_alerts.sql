-- DuckDB statement stating what the query of the same name returns.
WITH s AS (SELECT CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END AS station_id, landed_at FROM reading_docs),
last AS (SELECT station_id, max(landed_at) AS last_landed_at FROM s WHERE station_id IS NOT NULL GROUP BY station_id),
fl AS (SELECT max(landed_at) AS m FROM reading_docs)
SELECT station_id, last_landed_at, CAST(floor((epoch_us(m) - epoch_us(last_landed_at)) / 1e6) AS BIGINT) AS silent_s
FROM last, fl WHERE last_landed_at < m - INTERVAL 3 HOUR
