-- last_non_direct_attribution: reference result in DuckDB SQL over the raw tables.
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
lnd AS (
    SELECT *,
           last(CASE WHEN channel <> 'direct' THEN channel END IGNORE NULLS) OVER (
               PARTITION BY user_id ORDER BY event_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_non_direct
    FROM model_input
),
last_non_direct AS (
    SELECT coalesce(last_non_direct, channel) AS channel, sum(conversion_value) AS value
    FROM lnd WHERE conversion GROUP BY 1
)
SELECT * FROM last_non_direct
