-- acquisition_payback: reference result in DuckDB SQL over the raw tables.
WITH touches AS (
    SELECT DISTINCT ON (event_id) event_id, user_id, event_time,
           coalesce(lower(source), '(unknown)') AS channel,
           coalesce(interaction = 'conversion', false) AS conversion,
           CASE WHEN conversion_value IS NULL OR isnan(conversion_value) THEN 0.0
                ELSE conversion_value END AS value
    FROM touchpoints
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
users AS (
    SELECT user_id, arg_min(channel, (event_time, event_id)) AS channel,
           date_trunc('week', min(event_time))::DATE AS cohort_week
    FROM touches
    GROUP BY user_id
),
conversions AS (
    SELECT cohort_week, u.channel, user_id, value,
           (date_trunc('week', event_time)::DATE - cohort_week) // 7 AS week
    FROM touches t JOIN users u USING (user_id)
    WHERE conversion
),
cohorts AS (
    SELECT cohort_week, channel, count(*) AS users FROM users GROUP BY ALL
),
weeks AS (
    SELECT cohort_week, channel, 0 AS week FROM cohorts
    UNION
    SELECT cohort_week, channel, week FROM conversions
),
spend AS (
    SELECT date_trunc('week', spend_date)::DATE AS cohort_week, lower(platform) AS channel, sum(cost) AS spend
    FROM (SELECT DISTINCT * FROM ad_spend WHERE campaign_name IS NOT NULL)
    GROUP BY ALL
)
SELECT w.cohort_week, w.channel, w.week::BIGINT AS week, any_value(c.users) AS users,
       count(DISTINCT v.user_id) AS converters, coalesce(sum(v.value), 0.0) AS revenue,
       coalesce(any_value(s.spend), 0.0) AS spend
FROM weeks w
JOIN cohorts c USING (cohort_week, channel)
LEFT JOIN conversions v ON v.cohort_week = w.cohort_week AND v.channel = w.channel AND v.week <= w.week
LEFT JOIN spend s ON s.cohort_week = w.cohort_week AND s.channel = w.channel
GROUP BY w.cohort_week, w.channel, w.week
