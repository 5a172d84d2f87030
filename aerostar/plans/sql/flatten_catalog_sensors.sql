-- DuckDB statement stating what the query of the same name returns.
WITH flat_c AS (
  SELECT id AS station_id, name AS station_name, page, s.id AS sensor_id, s.parameter.name AS parameter_name,
    s.parameter.units AS units, s.parameter.displayName AS display_name
  FROM (SELECT id, name, page, unnest(sensors) AS s FROM station_catalog))
SELECT * FROM flat_c
