-- dedupe_touchpoints: reference result in DuckDB SQL over the raw tables.
SELECT DISTINCT ON (event_id) * FROM touchpoints
