-- path_frequency: reference result in DuckDB SQL over the raw tables.
WITH touches AS (
    SELECT DISTINCT ON (event_id) *
    FROM touchpoints
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
model_input AS (
    SELECT event_id, user_id, event_time,
           coalesce(lower(source), '(unknown)') AS channel,
           coalesce(interaction = 'conversion', false) AS conversion,
           CASE WHEN conversion_value IS NULL OR isnan(conversion_value) THEN 0.0
                ELSE conversion_value END AS conversion_value
    FROM touches
),
paths AS (
    SELECT user_id,
           list(channel ORDER BY event_time, event_id) AS path,
           bool_or(conversion) AS converted,
           max(conversion_value) AS max_value
    FROM model_input
    GROUP BY user_id
)
SELECT path, count(*) AS users, count(*) FILTER (WHERE converted) AS converters,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM paths GROUP BY path
