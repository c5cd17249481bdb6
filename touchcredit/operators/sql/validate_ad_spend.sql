-- validate_ad_spend: reference result in DuckDB SQL over the raw tables.
SELECT DISTINCT spend_date, platform, campaign_name, cost, account_id
FROM ad_spend WHERE campaign_name IS NOT NULL AND cost IS NOT NULL
