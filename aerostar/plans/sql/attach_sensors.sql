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
  FROM (SELECT id, name, page, unnest(sensors) AS s FROM station_catalog))
SELECT r.doc_id, r.station_id, r.sensor_id, r.value, r.measurement_time, r.year, r.month, r.day, r.hour,
  c.station_name, c.parameter_name, c.units, c.display_name
FROM flat_r r LEFT JOIN flat_c c ON r.station_id = c.station_id AND r.sensor_id = c.sensor_id
