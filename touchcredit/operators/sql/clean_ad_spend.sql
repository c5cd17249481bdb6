-- clean_ad_spend: reference result in DuckDB SQL over the raw tables.
SELECT spend_date, platform, replace(lower(campaign_name), ' ', '_') AS campaign_name,
       cost, account_id
FROM ad_spend WHERE campaign_name IS NOT NULL
