-- uses: stg_campaigns
SELECT 'stg_campaigns' AS asset, column_name, check_name, threshold::DOUBLE AS threshold, violations,
    violations = 0 AS passed
FROM (
    SELECT 'campaign_id', 'unique', NULL, count(campaign_id) - count(DISTINCT campaign_id) FROM stg_campaigns
    UNION ALL SELECT 'campaign_id', 'not_null', NULL, count(*) - count(campaign_id) FROM stg_campaigns
    UNION ALL SELECT 'is_successful', 'not_null', NULL, count(*) - count(is_successful) FROM stg_campaigns
    UNION ALL SELECT 'main_category', 'not_null', NULL, count(*) - count(main_category) FROM stg_campaigns
    UNION ALL SELECT 'country_code', 'not_null', NULL, count(*) - count(country_code) FROM stg_campaigns
    UNION ALL
    SELECT 'campaign_duration_days', 'min', 1, count(*) FROM stg_campaigns WHERE campaign_duration_days < 1
    UNION ALL
    SELECT 'campaign_duration_days', 'max', 120, count(*) FROM stg_campaigns WHERE campaign_duration_days > 120
) AS results (column_name, check_name, threshold, violations)
