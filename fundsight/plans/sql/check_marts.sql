-- uses: mart_success_by_category, mart_campaign_summary, mart_goal_size_analysis, mart_monthly_trends
SELECT asset, column_name, check_name, NULL::DOUBLE AS threshold, violations, violations = 0 AS passed
FROM (
    SELECT 'mart_success_by_category', unnest(['main_category', 'total_campaigns']), 'not_null',
        unnest([count(*) - count(main_category), count(*) - count(total_campaigns)])
    FROM mart_success_by_category
    UNION ALL
    SELECT 'mart_campaign_summary', unnest(['country_code', 'total_campaigns']), 'not_null',
        unnest([count(*) - count(country_code), count(*) - count(total_campaigns)])
    FROM mart_campaign_summary
    UNION ALL
    SELECT 'mart_campaign_summary', 'country_code', 'unique', count(country_code) - count(DISTINCT country_code)
    FROM mart_campaign_summary
    UNION ALL
    SELECT 'mart_goal_size_analysis', unnest(['goal_bucket', 'total_campaigns']), 'not_null',
        unnest([count(*) - count(goal_bucket), count(*) - count(total_campaigns)])
    FROM mart_goal_size_analysis
    UNION ALL
    SELECT 'mart_monthly_trends', unnest(['launch_year', 'launch_month']), 'not_null',
        unnest([count(*) - count(launch_year), count(*) - count(launch_month)])
    FROM mart_monthly_trends
) AS results (asset, column_name, check_name, violations)
