-- DuckDB statement stating what the query of the same name returns.
WITH e AS (SELECT doc_id, source_path, landed_at, unnest(results) AS r, unnest(range(len(results))) AS pos FROM reading_docs)
SELECT r.locationsId AS station_id, r.sensorsId AS sensor_id, r.value AS value, r.datetime.utc AS measurement_time,
  landed_at, source_path
FROM e WHERE r.locationsId IS NOT NULL AND r.sensorsId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.locationsId, r.sensorsId ORDER BY landed_at DESC, doc_id DESC, pos) = 1
