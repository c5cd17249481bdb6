-- attribution_share: reference result in DuckDB SQL over the raw tables.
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
),
last_click AS (
    SELECT channel, sum(conversion_value) AS last_click_value
    FROM model_input WHERE conversion GROUP BY channel
),
last_click_pct AS (
    SELECT channel, last_click_value,
           last_click_value / nullif(sum(last_click_value) OVER (), 0) AS last_click_pct
    FROM last_click
),
credit AS (
    SELECT event_id, user_id, channel, seq AS position, user_touches AS touches,
           CASE WHEN user_touches = 1 THEN 1.0
                WHEN user_touches = 2 THEN 0.5
                WHEN seq = 1 OR seq = user_touches THEN 0.4
                ELSE 0.2 / (user_touches - 2) END AS weight,
           user_max_value
    FROM mart
    WHERE user_max_value > 0
),
position_based AS (
    SELECT channel, sum(weight * user_max_value) AS multi_touch_value
    FROM credit GROUP BY channel HAVING sum(weight * user_max_value) > 0
),
position_pct AS (
    SELECT channel, multi_touch_value,
           multi_touch_value / nullif(sum(multi_touch_value) OVER (), 0) AS multi_touch_pct
    FROM position_based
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
),
long AS (
    SELECT 'last_click' AS model, channel, last_click_value AS value FROM last_click
    UNION ALL SELECT 'last_non_direct', channel, value FROM last_non_direct
    UNION ALL SELECT 'position_based', channel, multi_touch_value FROM position_based
)
SELECT model, channel, value, value / nullif(sum(value) OVER (PARTITION BY model), 0) AS share
FROM long
