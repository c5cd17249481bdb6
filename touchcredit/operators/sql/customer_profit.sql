WITH touches AS (
    SELECT DISTINCT event_id, user_id, CAST(event_time AS DATE) AS day,
           coalesce(lower(source), '(unknown)') AS channel, interaction,
           CASE WHEN conversion_value IS NULL OR isnan(conversion_value) THEN 0 ELSE conversion_value END AS value
    FROM touchpoints
    WHERE event_time IS NOT NULL
),
spend AS (
    SELECT spend_date AS day, lower(platform) AS channel,
           sum(CASE WHEN cost IS NULL OR isnan(cost) THEN 0 ELSE cost END) AS spend
    FROM (SELECT DISTINCT * FROM ad_spend)
    WHERE campaign_name IS NOT NULL
    GROUP BY ALL
),
clicks AS (SELECT day, channel, count(*) AS n FROM touches WHERE interaction = 'click' GROUP BY ALL),
amounts AS (
    SELECT user_id,
           CAST(interaction = 'click' AS INT) AS click,
           CAST(interaction = 'conversion' AS INT) AS conversion,
           CASE WHEN interaction = 'click' THEN coalesce(spend / n, 0) ELSE 0 END AS cost,
           CASE WHEN interaction = 'conversion' THEN value ELSE 0 END AS revenue
    FROM touches LEFT JOIN clicks USING (day, channel) LEFT JOIN spend USING (day, channel)
    UNION ALL
    SELECT NULL, 0, 0, coalesce(sum(spend), 0), 0 FROM spend ANTI JOIN clicks USING (day, channel)
)
SELECT user_id, CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(conversion) AS BIGINT) AS conversions,
       sum(cost) AS cost, sum(revenue) AS revenue, sum(revenue) - sum(cost) AS profit
FROM amounts
GROUP BY user_id
