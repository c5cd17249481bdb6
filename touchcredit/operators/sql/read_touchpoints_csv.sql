-- read_touchpoints_csv: reference result in DuckDB SQL over the raw tables.
WITH lines AS (
    SELECT DISTINCT file_name, line_no, line FROM journey_lines
    WHERE line <> 'user_id,timestamp,source,medium,campaign,interaction,conversion_value'
      AND line <> ''
),
split AS (
    SELECT file_name, line_no, line,
           regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS well_formed,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
               lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                         WHEN f = '' THEN NULL ELSE f END) AS f
    FROM lines
),
typed AS (
    SELECT file_name, line_no, f,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(replace(f[2], 'T', ' ') AS TIMESTAMP) END AS event_time
    FROM split
    WHERE well_formed AND len(f) = 7
)
SELECT file_name, line_no, user_id, event_time, f[3] AS source, f[4] AS medium, f[5] AS campaign,
       f[6] AS interaction, TRY_CAST(f[7] AS DOUBLE) AS conversion_value
FROM typed
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND (f[7] IS NULL OR regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
