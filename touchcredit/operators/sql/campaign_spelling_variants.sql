-- campaign_spelling_variants: reference result in DuckDB SQL over the raw tables.
WITH touch_campaigns AS (
    SELECT campaign AS spelling, count(*) AS touch_rows
    FROM (SELECT DISTINCT ON (event_id) campaign FROM touchpoints) t
    WHERE campaign IS NOT NULL GROUP BY campaign
),
spend_campaigns AS (
    SELECT campaign_name AS spelling, count(*) AS spend_rows, sum(cost) AS spend_cost
    FROM ad_spend WHERE campaign_name IS NOT NULL GROUP BY campaign_name
),
spellings AS (
    SELECT coalesce(t.spelling, s.spelling) AS spelling,
           replace(lower(coalesce(t.spelling, s.spelling)), ' ', '_') AS campaign_key,
           coalesce(t.touch_rows, 0) AS touch_rows,
           coalesce(s.spend_rows, 0) AS spend_rows,
           s.spend_cost
    FROM touch_campaigns t FULL OUTER JOIN spend_campaigns s ON t.spelling = s.spelling
),
keys AS (
    SELECT campaign_key FROM spellings GROUP BY campaign_key HAVING count(*) >= 2
)
SELECT s.campaign_key, s.spelling AS raw_spelling,
       CAST(s.touch_rows AS BIGINT) AS touch_rows, CAST(s.spend_rows AS BIGINT) AS spend_rows,
       s.campaign_key IN (SELECT campaign_name FROM campaign_catalog) AS in_catalog
FROM spellings s JOIN keys k ON s.campaign_key = k.campaign_key
