-- channel_touch_stats: reference result in DuckDB SQL over the raw tables.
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
)
SELECT channel, count(*) AS touches, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE conversion) AS conversions,
       coalesce(sum(conversion_value) FILTER (WHERE conversion), 0.0) AS revenue,
       count(*) / sum(count(*)) OVER () AS touch_share
FROM model_input GROUP BY channel
