-- The rows of each asset built from raw_campaigns, and the campaigns that they count.
-- uses: mart_success_by_category, mart_campaign_summary, mart_duration_analysis, mart_goal_size_analysis
-- uses: mart_monthly_trends, mart_staff_pick_impact
SELECT asset, row_count, coalesce(campaigns, 0)::BIGINT AS campaigns
FROM (
    SELECT 'raw_table', count(*), count(*) FROM raw_campaigns
    UNION ALL SELECT 'stg_campaigns', count(*), count(*) FROM stg_campaigns
    UNION ALL SELECT 'mart_success_by_category', count(*), sum(total_campaigns) FROM mart_success_by_category
    UNION ALL SELECT 'mart_campaign_summary', count(*), sum(total_campaigns) FROM mart_campaign_summary
    UNION ALL SELECT 'mart_duration_analysis', count(*), sum(total_campaigns) FROM mart_duration_analysis
    UNION ALL SELECT 'mart_goal_size_analysis', count(*), sum(total_campaigns) FROM mart_goal_size_analysis
    UNION ALL SELECT 'mart_monthly_trends', count(*), sum(total_campaigns) FROM mart_monthly_trends
    UNION ALL
    SELECT 'mart_staff_pick_impact', count(*), sum(coalesce(staff_pick_campaigns, 0) + coalesce(non_pick_campaigns, 0))
    FROM mart_staff_pick_impact
) AS sizes (asset, row_count, campaigns)
