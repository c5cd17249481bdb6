-- markov_attribution_all_users: reference result in DuckDB SQL over the raw tables.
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
channels AS (
    SELECT DISTINCT src AS channel FROM probs
    WHERE src NOT IN ('(start)', '(conversion)', '(null)')
),
scenario_names AS (
    SELECT NULL::VARCHAR AS removed UNION ALL SELECT channel FROM channels
),
scenarios AS (
    SELECT s.removed, e.src, e.dst,
           CASE WHEN e.src = s.removed OR e.dst = s.removed THEN 0.0 ELSE e.p END AS p
    FROM scenario_names s, probs e
),
push(removed, step, state, mass) AS (
    SELECT removed, 0, '(start)', 1.0::DOUBLE FROM scenario_names
    UNION ALL
    SELECT e.removed, m.step + 1, e.dst, sum(m.mass * e.p)
    FROM push m
    JOIN scenarios e ON e.removed IS NOT DISTINCT FROM m.removed AND e.src = m.state
    WHERE m.step < 2000 AND e.p > 0
    GROUP BY e.removed, m.step + 1, e.dst
),
exact AS (
    SELECT s.removed, coalesce(sum(m.mass) FILTER (WHERE m.state = '(conversion)'), 0.0) AS probability
    FROM scenario_names s LEFT JOIN push m ON m.removed IS NOT DISTINCT FROM s.removed
    GROUP BY s.removed
),
effects AS (
    SELECT e.removed AS channel,
           CASE WHEN b.probability > 0 THEN 1 - e.probability / b.probability ELSE 0.0 END AS effect
    FROM exact e, (SELECT probability FROM exact WHERE removed IS NULL) b
    WHERE e.removed IS NOT NULL
),
revenue AS (
    SELECT coalesce(sum(conversion_value) FILTER (WHERE conversion), 0.0) AS revenue
    FROM model_input
)
SELECT e.channel,
       CASE WHEN t.total > 0 THEN e.effect / t.total * r.revenue ELSE 0.0 END AS markov_value
FROM effects e, (SELECT sum(effect) AS total FROM effects) t, revenue r
