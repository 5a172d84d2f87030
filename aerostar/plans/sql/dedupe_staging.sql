-- DuckDB statement stating what the query of the same name returns.
SELECT *, count(*) AS copies FROM stg_air_quality GROUP BY ALL
