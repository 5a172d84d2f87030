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
  FROM (SELECT * FROM weather_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1)),
flat_c AS (
  SELECT id AS station_id, name AS station_name, page, s.id AS sensor_id, s.parameter.name AS parameter_name,
    s.parameter.units AS units, s.parameter.displayName AS display_name
  FROM (SELECT id, name, page, unnest(sensors) AS s FROM station_catalog)),
staged AS (
  SELECT CAST(r.station_id AS VARCHAR) AS station_id, CAST(r.sensor_id AS VARCHAR) AS sensor_id, r.value,
    r.measurement_time, r.latitude, r.longitude, r.year, r.month, r.day, r.hour,
    c.station_name, c.parameter_name, c.units, c.display_name,
    w.temperature, w.feels_like, w.humidity, w.pressure, w.dew_point, w.uvi, w.clouds, w.wind_speed,
    w.wind_deg, w.wind_gust, w.weather_timestamp
  FROM flat_r r
  LEFT JOIN flat_c c ON r.station_id = c.station_id AND r.sensor_id = c.sensor_id
  LEFT JOIN flat_w w ON CAST(r.station_id AS VARCHAR) = w.station_id AND r.year = w.year AND r.month = w.month
    AND r.day = w.day AND r.hour = w.hour),
loaded AS (
  SELECT station_id, sensor_id, value, CASE WHEN regexp_matches(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$') AND CAST(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 6) AS INT) < 60 AND (regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8) = 'Z' OR CAST(substr(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),5,2) AS INT) < 60) THEN TRY_CAST(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 1) || '-' || regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 2) || '-' || regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 3) || ' ' || regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 4) || ':' || regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 5) || ':' || regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 6) || rpad(coalesce(nullif(substr(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 7), 1, 7), ''), '.'), 7, '0') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8) = 'Z' THEN 0 ELSE (CASE WHEN substr(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),1,1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),2,2) AS INT) * 60 + CAST(substr(regexp_extract(measurement_time, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),5,2) AS INT)) END AS BIGINT)) END AS measurement_time, latitude, longitude,
    year, month, day, hour, station_name, parameter_name, units, display_name, temperature, feels_like,
    humidity, pressure, dew_point, uvi, clouds, wind_speed, wind_deg, wind_gust,
    CASE WHEN abs(weather_timestamp) <= 9.2e9 THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(weather_timestamp) END AS weather_timestamp
  FROM staged),
base AS (
  SELECT station_id, sensor_id, value AS parameter_value,
    measurement_time AS parameter_measurement_time,
    CASE WHEN measurement_time < weather_timestamp - INTERVAL 1 DAY THEN 'inactive' ELSE 'active' END AS sensor_status,
    CAST(round(TRY_CAST(latitude AS DECIMAL(20,10)), 4) AS DOUBLE) AS latitude,
    CAST(round(TRY_CAST(longitude AS DECIMAL(20,10)), 4) AS DOUBLE) AS longitude,
    station_name, parameter_name, display_name, units,
    CASE WHEN parameter_name IN ('pm1','pm10','pm25','no2','so2','nox','no','o3') THEN 'pollutant'
         WHEN parameter_name IN ('temperature','relativehumidity') THEN 'weather'
         WHEN parameter_name IN ('um003') THEN 'particle_count' ELSE 'other' END AS parameter_category,
    CAST(round(TRY_CAST(temperature AS DECIMAL(20,10)) - 273.15, 2) AS DOUBLE) AS temperature,
    CAST(round(TRY_CAST(feels_like AS DECIMAL(20,10)) - 273.15, 2) AS DOUBLE) AS apparent_temperature,
    humidity, pressure, dew_point, uvi, clouds, wind_speed, wind_deg, wind_gust, weather_timestamp,
    TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
    TRY_CAST(day AS INTEGER) AS day, TRY_CAST(hour AS INTEGER) AS hour
  FROM stg_air_quality),
fact AS (
  SELECT station_id, sensor_id, parameter_value, parameter_measurement_time, sensor_status,
    temperature, apparent_temperature, humidity, pressure, dew_point, uvi, clouds, wind_speed,
    wind_deg, wind_gust, weather_timestamp,
    TRY_CAST(make_timestamp(year, month, day, hour, 0, 0.0) AS TIMESTAMP) AS ingestion_time
  FROM base),
new_rows AS (SELECT * FROM loaded ),
nbase AS (
  SELECT station_id, sensor_id, value AS parameter_value,
    measurement_time AS parameter_measurement_time,
    CASE WHEN measurement_time < weather_timestamp - INTERVAL 1 DAY THEN 'inactive' ELSE 'active' END AS sensor_status,
    CAST(round(TRY_CAST(latitude AS DECIMAL(20,10)), 4) AS DOUBLE) AS latitude,
    CAST(round(TRY_CAST(longitude AS DECIMAL(20,10)), 4) AS DOUBLE) AS longitude,
    station_name, parameter_name, display_name, units,
    CASE WHEN parameter_name IN ('pm1','pm10','pm25','no2','so2','nox','no','o3') THEN 'pollutant'
         WHEN parameter_name IN ('temperature','relativehumidity') THEN 'weather'
         WHEN parameter_name IN ('um003') THEN 'particle_count' ELSE 'other' END AS parameter_category,
    CAST(round(TRY_CAST(temperature AS DECIMAL(20,10)) - 273.15, 2) AS DOUBLE) AS temperature,
    CAST(round(TRY_CAST(feels_like AS DECIMAL(20,10)) - 273.15, 2) AS DOUBLE) AS apparent_temperature,
    humidity, pressure, dew_point, uvi, clouds, wind_speed, wind_deg, wind_gust, weather_timestamp,
    TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
    TRY_CAST(day AS INTEGER) AS day, TRY_CAST(hour AS INTEGER) AS hour
  FROM new_rows),
nfact AS (
  SELECT station_id, sensor_id, parameter_value, parameter_measurement_time, sensor_status,
    temperature, apparent_temperature, humidity, pressure, dew_point, uvi, clouds, wind_speed,
    wind_deg, wind_gust, weather_timestamp,
    TRY_CAST(make_timestamp(year, month, day, hour, 0, 0.0) AS TIMESTAMP) AS ingestion_time
  FROM nbase)
SELECT * FROM fact UNION ALL SELECT * FROM nfact WHERE weather_timestamp > (SELECT max(weather_timestamp) FROM fact)
