-- last_click_attribution: reference result in DuckDB SQL over the raw tables.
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
last_click AS (
    SELECT channel, sum(conversion_value) AS last_click_value
    FROM model_input WHERE conversion GROUP BY channel
),
last_click_pct AS (
    SELECT channel, last_click_value,
           last_click_value / nullif(sum(last_click_value) OVER (), 0) AS last_click_pct
    FROM last_click
)
SELECT * FROM last_click_pct
