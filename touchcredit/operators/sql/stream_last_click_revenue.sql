-- stream_last_click_revenue: reference result in DuckDB SQL over the raw tables.
WITH conversions AS (
    SELECT DISTINCT ON (event_id) *
    FROM touchpoints
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND interaction = 'conversion'
)
SELECT CAST(event_time AS DATE) AS day, coalesce(lower(source), '(unknown)') AS channel,
       count(*) AS conversions,
       sum(CASE WHEN conversion_value IS NULL OR isnan(conversion_value) THEN 0.0
                ELSE conversion_value END) AS revenue
FROM conversions GROUP BY 1, 2
