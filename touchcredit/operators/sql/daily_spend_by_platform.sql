-- daily_spend_by_platform: reference result in DuckDB SQL over the raw tables.
WITH spend_lines AS (
    SELECT DISTINCT spend_date, platform, campaign_name, cost, account_id
    FROM ad_spend WHERE campaign_name IS NOT NULL
)
SELECT spend_date, lower(platform) AS platform, count(*) AS lines,
       coalesce(sum(cost), 0.0) AS cost
FROM spend_lines GROUP BY spend_date, lower(platform)
