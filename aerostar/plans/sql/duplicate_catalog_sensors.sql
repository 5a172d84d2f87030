-- DuckDB statement stating what the query of the same name returns.
SELECT id AS station_id, page, s.id AS sensor_id, count(*) AS times
FROM (SELECT id, page, unnest(sensors) AS s FROM station_catalog) WHERE s.id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
