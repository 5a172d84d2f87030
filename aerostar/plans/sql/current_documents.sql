-- DuckDB statement stating what the query of the same name returns.
SELECT feed, source_path, arg_max(doc_id, (landed_at, doc_id)) AS doc_id, max(landed_at) AS landed_at,
  count(DISTINCT doc_id) AS landings, CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END AS station_id, CASE WHEN regexp_matches(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END AS path_hour
FROM (SELECT 'openaq' AS feed, source_path, doc_id, landed_at FROM reading_docs) GROUP BY feed, source_path
UNION ALL
SELECT feed, source_path, arg_max(doc_id, (landed_at, doc_id)), max(landed_at), count(DISTINCT doc_id),
  CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END, CASE WHEN regexp_matches(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END
FROM (SELECT 'weather' AS feed, source_path, doc_id, landed_at FROM weather_docs) GROUP BY feed, source_path
