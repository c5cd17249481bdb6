-- stream_late_touches: reference result in DuckDB SQL over the raw tables.
WITH arrivals AS (
    SELECT DISTINCT ON (event_id) *
    FROM touchpoints
    WHERE event_time IS NOT NULL
)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS touches,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 60 MINUTE) AS late_touches,
       max(date_sub('minute', event_time, received_at)) AS max_delay_minutes
FROM arrivals GROUP BY 1
