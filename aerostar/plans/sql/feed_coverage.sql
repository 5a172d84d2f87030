-- DuckDB statement stating what the query of the same name returns.
WITH sh AS (SELECT DISTINCT * FROM (SELECT 'openaq' AS feed, CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END AS station_id, CASE WHEN regexp_matches(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END AS hour FROM reading_docs UNION ALL SELECT 'weather', CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END, CASE WHEN regexp_matches(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END FROM weather_docs)
  WHERE station_id IS NOT NULL AND hour IS NOT NULL),
ph AS (SELECT station_id, hour, bool_or(feed = 'openaq') AS r, bool_or(feed = 'weather') AS w FROM sh GROUP BY ALL)
SELECT station_id, CAST(hour AS DATE) AS day, count(*) FILTER (WHERE r) AS reading_hours,
  count(*) FILTER (WHERE w) AS weather_hours, count(*) FILTER (WHERE r AND w) AS both_hours FROM ph GROUP BY ALL
