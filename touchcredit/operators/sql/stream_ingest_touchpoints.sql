-- stream_ingest_touchpoints: reference result in DuckDB SQL over the raw tables.
SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM touchpoints) t
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND interaction IN ('click', 'conversion')
