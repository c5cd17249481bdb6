-- clean_touchpoints: reference result in DuckDB SQL over the raw tables.
SELECT event_id, user_id, event_time, lower(source) AS source, medium,
       replace(lower(campaign), ' ', '_') AS campaign_name, interaction, conversion_value
FROM touchpoints
