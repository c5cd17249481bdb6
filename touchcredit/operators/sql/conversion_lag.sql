-- conversion_lag: reference result in DuckDB SQL over the raw tables.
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
sequenced AS (
    SELECT *,
           row_number() OVER w AS seq,
           count(*) OVER u AS user_touches,
           lag(channel) OVER w AS previous_channel,
           bool_or(conversion) OVER u AS user_converted,
           max(conversion_value) OVER u AS user_max_value
    FROM model_input
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id),
           u AS (PARTITION BY user_id)
),
mart AS (
    SELECT * FROM sequenced WHERE user_converted
)
SELECT user_id, min(event_time) AS first_touch_time,
       arg_min(event_time, seq) FILTER (WHERE conversion) AS first_conversion_time,
       date_sub('minute', min(event_time), arg_min(event_time, seq) FILTER (WHERE conversion)) AS lag_minutes,
       min(seq) FILTER (WHERE conversion) - 1 AS touches_before
FROM mart GROUP BY user_id
