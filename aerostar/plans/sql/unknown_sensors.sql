-- DuckDB statement stating what the query of the same name returns.
WITH flat_r AS (
  SELECT doc_id, source_path, r.locationsId AS station_id, r.sensorsId AS sensor_id, r.value AS value,
    r.datetime.utc AS measurement_time, r.coordinates.latitude AS latitude, r.coordinates.longitude AS longitude,
    regexp_extract(source_path, '/openaq/(\d{4})/', 1) AS year,
    regexp_extract(source_path, '/openaq/\d{4}/(\d{2})/', 1) AS month,
    regexp_extract(source_path, '/openaq/\d{4}/\d{2}/(\d{2})/', 1) AS day,
    regexp_extract(source_path, '/openaq/\d{4}/\d{2}/\d{2}/(\d{2})/', 1) AS hour
  FROM (SELECT doc_id, source_path, unnest(results) AS r FROM (SELECT * FROM reading_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1))),
flat_c AS (
  SELECT id AS station_id, name AS station_name, page, s.id AS sensor_id, s.parameter.name AS parameter_name,
    s.parameter.units AS units, s.parameter.displayName AS display_name
  FROM (SELECT id, name, page, unnest(sensors) AS s FROM station_catalog)),
u AS (SELECT station_id, sensor_id, CASE WHEN regexp_matches(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/') THEN TRY_CAST(regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) || '-' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) || ' ' || regexp_extract(source_path, '/openaq/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) || ':00:00' AS TIMESTAMP) END AS h FROM flat_r r
  WHERE station_id IS NOT NULL AND sensor_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM flat_c c WHERE c.station_id = r.station_id AND c.sensor_id = r.sensor_id))
SELECT station_id, sensor_id, count(*) AS readings, min(h) AS first_hour, max(h) AS last_hour,
  station_id IN (SELECT id FROM station_catalog WHERE id IS NOT NULL) AS station_listed
FROM u GROUP BY station_id, sensor_id
