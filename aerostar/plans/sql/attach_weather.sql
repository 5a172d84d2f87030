-- DuckDB statement stating what the query of the same name returns.
WITH flat_r AS (
  SELECT doc_id, source_path, r.locationsId AS station_id, r.sensorsId AS sensor_id, r.value AS value,
    r.datetime.utc AS measurement_time, r.coordinates.latitude AS latitude, r.coordinates.longitude AS longitude,
    regexp_extract(source_path, '/openaq/(\d{4})/', 1) AS year,
    regexp_extract(source_path, '/openaq/\d{4}/(\d{2})/', 1) AS month,
    regexp_extract(source_path, '/openaq/\d{4}/\d{2}/(\d{2})/', 1) AS day,
    regexp_extract(source_path, '/openaq/\d{4}/\d{2}/\d{2}/(\d{2})/', 1) AS hour
  FROM (SELECT doc_id, source_path, unnest(results) AS r FROM (SELECT * FROM reading_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1))),
flat_w AS (
  SELECT doc_id, source_path, regexp_extract(source_path, '(\d+)\.json$', 1) AS station_id, regexp_extract(source_path, '/weather/(\d{4})/', 1) AS year,
    regexp_extract(source_path, '/weather/\d{4}/(\d{2})/', 1) AS month,
    regexp_extract(source_path, '/weather/\d{4}/\d{2}/(\d{2})/', 1) AS day,
    regexp_extract(source_path, '/weather/\d{4}/\d{2}/\d{2}/(\d{2})/', 1) AS hour, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) AS body_ok,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.temp') AS DOUBLE) END AS temperature, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.feels_like') AS DOUBLE) END AS feels_like, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.pressure') AS DOUBLE) END AS pressure, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.dew_point') AS DOUBLE) END AS dew_point, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.uvi') AS DOUBLE) END AS uvi, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.clouds') AS DOUBLE) END AS clouds,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.wind_speed') AS DOUBLE) END AS wind_speed, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.wind_deg') AS DOUBLE) END AS wind_deg, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.wind_gust') AS DOUBLE) END AS wind_gust,
    CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false) THEN TRY_CAST(json_extract(body, '$.current.dt') AS BIGINT) END AS weather_timestamp
  FROM (SELECT * FROM weather_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1))
SELECT r.doc_id, CAST(r.station_id AS VARCHAR) AS station_id, r.sensor_id, r.value, r.measurement_time,
  r.year, r.month, r.day, r.hour, w.temperature, w.feels_like, w.humidity, w.pressure, w.dew_point, w.uvi,
  w.clouds, w.wind_speed, w.wind_deg, w.wind_gust, w.weather_timestamp
FROM flat_r r LEFT JOIN flat_w w ON CAST(r.station_id AS VARCHAR) = w.station_id AND r.year = w.year
  AND r.month = w.month AND r.day = w.day AND r.hour = w.hour
