-- stage_ad_spend: reference result in DuckDB SQL over the raw tables.
WITH spend_lines AS (
    SELECT DISTINCT spend_date, platform, campaign_name, cost, account_id
    FROM ad_spend WHERE campaign_name IS NOT NULL
)
SELECT spend_date, platform, replace(lower(campaign_name), ' ', '_') AS campaign_name,
       cost, account_id
FROM spend_lines
