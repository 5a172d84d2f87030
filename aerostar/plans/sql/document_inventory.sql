-- DuckDB statement stating what the query of the same name returns.
WITH d AS (SELECT 'openaq' AS feed, doc_id, source_path, landed_at, regexp_extract(source_path, '/openaq/(\d{4})/', 1) AS year,
    regexp_extract(source_path, '/openaq/\d{4}/(\d{2})/', 1) AS month,
    regexp_extract(source_path, '/openaq/\d{4}/\d{2}/(\d{2})/', 1) AS day,
    regexp_extract(source_path, '/openaq/\d{4}/\d{2}/\d{2}/(\d{2})/', 1) AS hour FROM reading_docs UNION ALL SELECT 'weather', doc_id, source_path, landed_at, regexp_extract(source_path, '/weather/(\d{4})/', 1) AS year,
    regexp_extract(source_path, '/weather/\d{4}/(\d{2})/', 1) AS month,
    regexp_extract(source_path, '/weather/\d{4}/\d{2}/(\d{2})/', 1) AS day,
    regexp_extract(source_path, '/weather/\d{4}/\d{2}/\d{2}/(\d{2})/', 1) AS hour FROM weather_docs)
SELECT feed, year, month, day, hour, count(DISTINCT source_path) AS current_files, count(DISTINCT doc_id) AS landings,
  count(*) - count(DISTINCT doc_id) AS copies,
  count(DISTINCT doc_id) FILTER (WHERE CAST(landed_at AS TIMESTAMP) >= TRY_CAST(make_timestamp(TRY_CAST(year AS BIGINT), TRY_CAST(month AS BIGINT), TRY_CAST(day AS BIGINT), TRY_CAST(hour AS BIGINT), 0, 0.0) AS TIMESTAMP) + INTERVAL 1 HOUR) AS late_landings,
  count(DISTINCT regexp_extract(source_path, '(\d+)\.json$', 1)) FILTER (WHERE regexp_extract(source_path, '(\d+)\.json$', 1) <> '') AS stations
FROM d GROUP BY ALL
