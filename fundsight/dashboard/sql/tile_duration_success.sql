-- uses: stg_campaigns
SELECT
    campaign_duration_days,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct
FROM stg_campaigns
WHERE campaign_duration_days BETWEEN 1 AND 120
GROUP BY campaign_duration_days
