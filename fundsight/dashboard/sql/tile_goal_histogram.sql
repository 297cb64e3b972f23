-- uses: goal_bands, mart_goal_size_analysis
SELECT
    goal_bucket,
    goal_bucket_label,
    coalesce(mart.total_campaigns, 0) AS total_campaigns,
    round(10000 * coalesce(mart.total_campaigns, 0) / sum(mart.total_campaigns) OVER ()) / 100 AS share_pct,
    success_rate_pct
FROM goal_bands LEFT JOIN mart_goal_size_analysis AS mart USING (goal_bucket, goal_bucket_label)
