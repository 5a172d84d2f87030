-- DuckDB statement stating what the query of the same name returns.
WITH first AS (SELECT * FROM station_catalog WHERE country_id = 79 QUALIFY row_number() OVER (PARTITION BY id ORDER BY page) = 1),
agg AS (SELECT id, list_sort(list_distinct(list(page))) AS pages, count(*) AS listings FROM station_catalog WHERE country_id = 79 GROUP BY id)
SELECT first.id, name, coordinates, sensors, pages, listings,
  coalesce(len(list_distinct(list_filter(list_transform(sensors, lambda s: s.id), lambda x: x IS NOT NULL))), 0) AS sensor_count
FROM first JOIN agg USING (id)
