-- DuckDB statement stating what the query of the same name returns.
WITH cur AS (SELECT CASE WHEN regexp_matches(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END AS ph, results FROM (SELECT * FROM reading_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1)),
files AS (SELECT ph, count(*) AS files, sum(coalesce(len(results), 0)) AS readings,
  sum(coalesce(len(list_filter(results, lambda e: e.value IS NULL)), 0)) AS null_values FROM cur GROUP BY ph),
st AS (SELECT ph, count(DISTINCT r.locationsId) AS stations FROM (SELECT ph, unnest(results) AS r FROM cur) GROUP BY ph)
SELECT files.ph AS path_hour, files, coalesce(stations, 0) AS stations, CAST(readings AS BIGINT) AS readings,
  CAST(null_values AS BIGINT) AS null_values
FROM files LEFT JOIN st ON files.ph IS NOT DISTINCT FROM st.ph
