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
  FROM stg_air_quality)
SELECT * FROM base
