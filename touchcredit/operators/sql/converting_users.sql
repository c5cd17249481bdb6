-- converting_users: reference result in DuckDB SQL over the raw tables.
SELECT DISTINCT user_id FROM touchpoints
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND interaction = 'conversion'
