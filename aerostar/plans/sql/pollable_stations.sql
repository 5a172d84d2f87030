-- DuckDB statement stating what the query of the same name returns.
WITH first AS (SELECT * FROM station_catalog WHERE country_id = 79 AND coordinates IS NOT NULL AND coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL AND coordinates.latitude <> 0 AND coordinates.longitude <> 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY page) = 1)
SELECT id, name, coordinates.latitude AS latitude, coordinates.longitude AS longitude FROM first
