-- build_attribution_mart: reference result in DuckDB SQL over the raw tables.
WITH touches AS (
    SELECT DISTINCT ON (event_id) *
    FROM touchpoints
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT *,
           lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id)
               AS previous_event_time
    FROM touches
),
flags AS (
    SELECT *,
           date_sub('minute', previous_event_time, event_time) AS minutes_since_last_click,
           CASE WHEN previous_event_time IS NULL
                  OR date_sub('minute', previous_event_time, event_time) > 30
                THEN 1 ELSE 0 END AS is_new_session
    FROM gaps
),
sessions AS (
    SELECT *,
           CAST(sum(is_new_session) OVER (
               PARTITION BY user_id ORDER BY event_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_seq,
           bool_or(coalesce(interaction = 'conversion', false))
               OVER (PARTITION BY user_id) AS user_converted
    FROM flags
)
SELECT CAST(user_id AS VARCHAR) || '-' || CAST(session_seq AS VARCHAR) AS session_id,
       event_id, user_id, event_time, lower(source) AS source, medium,
       replace(lower(campaign), ' ', '_') AS campaign_name, interaction, conversion_value
FROM sessions
WHERE user_converted
