-- DuckDB statement stating what the query of the same name returns.
WITH d AS (SELECT DISTINCT * FROM (SELECT 'openaq' AS feed, doc_id, landed_at, CASE WHEN regexp_matches(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END AS ph FROM reading_docs UNION ALL SELECT 'weather', doc_id, landed_at, CASE WHEN regexp_matches(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/weather/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END FROM weather_docs) WHERE ph IS NOT NULL),
l AS (SELECT feed, CAST(ph AS DATE) AS day, (epoch_us(CAST(landed_at AS TIMESTAMP)) - epoch_us(ph)) / 1e6 AS lag_s FROM d)
SELECT feed, day, count(*) AS landings, count(*) FILTER (WHERE lag_s >= 3600) AS late_landings, avg(lag_s) AS mean_lag_s,
  max(lag_s) AS max_lag_s FROM l GROUP BY ALL
