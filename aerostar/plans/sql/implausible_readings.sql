-- DuckDB statement stating what the query of the same name returns.
SELECT doc_id, source_path, r.locationsId AS station_id, r.sensorsId AS sensor_id, r.value AS value,
  CASE WHEN r.value IS NULL THEN 'null_value' ELSE 'negative_value' END AS reason
FROM (SELECT doc_id, source_path, unnest(results) AS r FROM (SELECT * FROM reading_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1))
WHERE r.value IS NULL OR r.value < 0
