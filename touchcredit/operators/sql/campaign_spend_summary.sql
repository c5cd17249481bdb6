-- campaign_spend_summary: reference result in DuckDB SQL over the raw tables.
WITH spend_lines AS (
    SELECT DISTINCT spend_date, platform, campaign_name, cost, account_id
    FROM ad_spend WHERE campaign_name IS NOT NULL
),
per_campaign AS (
    SELECT replace(lower(campaign_name), ' ', '_') AS campaign_name, count(*) AS lines,
           coalesce(sum(cost), 0.0) AS cost, count(DISTINCT spend_date) AS days,
           min(spend_date) AS first_date, max(spend_date) AS last_date
    FROM spend_lines GROUP BY 1
),
catalog AS (
    SELECT campaign_name, arg_min(display_name, campaign_id) AS display_name
    FROM campaign_catalog GROUP BY campaign_name
)
SELECT p.*, c.display_name
FROM per_campaign p LEFT JOIN catalog c ON p.campaign_name = c.campaign_name
