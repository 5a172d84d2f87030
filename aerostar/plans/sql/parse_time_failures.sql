-- DuckDB statement stating what the query of the same name returns.
WITH e AS (SELECT doc_id, source_path, unnest(results) AS r FROM (SELECT * FROM reading_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1)),
rd AS (SELECT 'openaq' AS feed, doc_id, source_path, r.sensorsId AS sensor_id, r.datetime.utc AS raw_text,
  CASE WHEN r.datetime IS NULL OR r.datetime.utc IS NULL THEN 'missing_time'
       WHEN (CASE WHEN regexp_matches(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$') AND CAST(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 6) AS INT) < 60 AND (regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8) = 'Z' OR CAST(substr(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),5,2) AS INT) < 60) THEN TRY_CAST(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 1) || '-' || regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 2) || '-' || regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 3) || ' ' || regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 4) || ':' || regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 5) || ':' || regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 6) || rpad(coalesce(nullif(substr(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 7), 1, 7), ''), '.'), 7, '0') AS TIMESTAMP) - to_minutes(CAST(CASE WHEN regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8) = 'Z' THEN 0 ELSE (CASE WHEN substr(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),1,1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),2,2) AS INT) * 60 + CAST(substr(regexp_extract(r.datetime.utc, '^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})$', 8),5,2) AS INT)) END AS BIGINT)) END) IS NULL THEN 'unparsable_time' END AS reason FROM e),
w AS (SELECT doc_id, source_path, TRY_CAST(json_extract(body, '$.current.dt') AS BIGINT) AS dt FROM (SELECT * FROM weather_docs QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC, doc_id DESC) = 1) WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT' END, false)),
wd AS (SELECT 'weather' AS feed, doc_id, source_path, CAST(NULL AS BIGINT) AS sensor_id, CAST(dt AS VARCHAR) AS raw_text,
  CASE WHEN dt IS NULL THEN 'missing_time' WHEN abs(dt) > 9.2e9 THEN 'out_of_range_epoch' END AS reason FROM w)
SELECT * FROM rd WHERE reason IS NOT NULL UNION ALL SELECT * FROM wd WHERE reason IS NOT NULL
