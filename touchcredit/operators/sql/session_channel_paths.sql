-- session_channel_paths: reference result in DuckDB SQL over the raw tables.
WITH touches AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, event_time,
           coalesce(lower(source), '(unknown)') AS channel,
           coalesce(interaction = 'conversion', false) AS conversion,
           CASE WHEN conversion_value IS NULL OR isnan(conversion_value) THEN 0.0
                ELSE conversion_value END AS value
    FROM touchpoints
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, date_sub('minute', lag(event_time) OVER w, event_time) AS minutes
    FROM touches
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, sum(CASE WHEN minutes IS NULL OR minutes > 30 THEN 1 ELSE 0 END) OVER w AS session_seq
    FROM gaps
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT user_id || '-' || session_seq::BIGINT AS session_id, user_id,
       list(channel ORDER BY event_time, event_id) AS path,
       count(*) AS touches, bool_or(conversion) AS converted,
       coalesce(sum(value) FILTER (WHERE conversion), 0.0) AS revenue
FROM numbered
GROUP BY user_id, session_seq
