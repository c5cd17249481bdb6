-- state_conversion_probability: reference result in DuckDB SQL over the raw tables.
WITH RECURSIVE touches AS (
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
    SELECT * FROM sequenced 
),
steps AS (
    SELECT user_id, seq - 1 AS step, coalesce(previous_channel, '(start)') AS src, channel AS dst
    FROM mart
    UNION ALL
    SELECT user_id, seq AS step, channel AS src,
           CASE WHEN user_converted THEN '(conversion)' ELSE '(null)' END AS dst
    FROM mart
    WHERE seq = user_touches
),
counts AS (
    SELECT src, dst, count(*) AS n,
           arg_min(user_id, (user_id, step)) AS first_user_id,
           arg_min(step, (user_id, step)) AS first_step
    FROM steps
    GROUP BY src, dst
),
probs AS (
    SELECT src, dst, n, n / sum(n) OVER (PARTITION BY src) AS p
    FROM counts
),
push(origin, step, state, mass) AS (
    SELECT src, 0, src, 1.0::DOUBLE FROM (SELECT DISTINCT src FROM probs)
    UNION ALL
    SELECT m.origin, m.step + 1, e.dst, sum(m.mass * e.p)
    FROM push m JOIN probs e ON e.src = m.state
    WHERE m.step < 2000
    GROUP BY m.origin, m.step + 1, e.dst
)
SELECT origin AS state,
       coalesce(sum(mass) FILTER (WHERE state = '(conversion)'), 0.0) AS probability
FROM push GROUP BY origin
