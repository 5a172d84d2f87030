-- DuckDB statement stating what the query of the same name returns.
WITH r AS (SELECT * FROM reading_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1), w AS (SELECT * FROM weather_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1)
SELECT 'openaq' AS feed, doc_id, source_path, landed_at, 'bad_path' AS reason FROM r WHERE (CASE WHEN regexp_matches(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END IS NULL OR CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END IS NULL)
UNION ALL SELECT 'openaq', doc_id, source_path, landed_at, 'no_results' FROM r WHERE results IS NULL OR len(results) = 0
UNION ALL SELECT 'openaq', doc_id, source_path, landed_at, 'station_mismatch' FROM r WHERE len(results) > 0
  AND coalesce(list_bool_or(list_transform(results, lambda x: x.locationsId IS NULL OR x.locationsId <> CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END)), false)
UNION ALL SELECT 'weather', doc_id, source_path, landed_at, 'bad_path' FROM w WHERE (CASE WHEN regexp_matches(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END IS NULL OR CASE WHEN regexp_extract(source_path, '(\d+)\.json$', 1) <> '' THEN TRY_CAST(regexp_extract(source_path, '(\d+)\.json$', 1) AS BIGINT) END IS NULL)
UNION ALL SELECT 'weather', doc_id, source_path, landed_at, 'unparsable' FROM w WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
UNION ALL SELECT 'weather', doc_id, source_path, landed_at, 'no_current' FROM w WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false)
