-- DuckDB statement stating what the query of the same name returns.
WITH base AS (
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
dim_station AS (
  SELECT DISTINCT station_id, station_name, latitude, longitude FROM base WHERE station_id IS NOT NULL),
dim_sensor AS (
  SELECT DISTINCT sensor_id, parameter_name, display_name, units, parameter_category FROM base WHERE sensor_id IS NOT NULL),
st AS (
  SELECT station_id, station_name, latitude, longitude FROM dim_station
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY (station_name IS NOT NULL) DESC,
    station_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1),
se AS (
  SELECT sensor_id, parameter_name, units, display_name, parameter_category FROM dim_sensor
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY (parameter_name IS NOT NULL) DESC,
    parameter_name DESC NULLS LAST, units DESC NULLS LAST, display_name DESC NULLS LAST) = 1),
newest AS (
  SELECT * FROM fact WHERE station_id IS NOT NULL AND sensor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, sensor_id ORDER BY ingestion_time DESC NULLS LAST,
    weather_timestamp DESC NULLS LAST, parameter_measurement_time DESC NULLS LAST, parameter_value DESC NULLS LAST) = 1)
SELECT n.station_id, any_value(st.station_name) AS station_name,
  count(*) FILTER (WHERE sensor_status = 'active') AS active_sensors,
  count(*) FILTER (WHERE sensor_status = 'inactive') AS inactive_sensors, count(*) AS total_sensors
FROM newest n LEFT JOIN st USING (station_id) GROUP BY n.station_id
