-- DuckDB statement stating what the query of the same name returns.
WITH first AS (SELECT * FROM station_catalog WHERE country_id = 79 QUALIFY row_number() OVER (PARTITION BY id ORDER BY page) = 1)
SELECT id, name, coordinates, sensors FROM first ORDER BY md5('0:' || CAST(id AS VARCHAR)), id LIMIT 20
