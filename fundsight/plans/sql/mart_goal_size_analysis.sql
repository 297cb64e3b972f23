-- uses: banded_campaigns, goal_bands
SELECT
    goal_bucket,
    goal_bucket_label,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct,
    round(sum(goal_cents) / count(goal_cents)) / 100 AS avg_goal_usd,
    round(sum(pledged_cents) / count(pledged_cents)) / 100 AS avg_pledged_usd,
    round(10 * sum(backers_count) / count(backers_count)) / 10 AS avg_backers,
    round(10 * sum(campaign_duration_days) / count(campaign_duration_days)) / 10 AS avg_duration_days,
    count(*) FILTER (is_staff_pick) AS staff_pick_count
FROM banded_campaigns JOIN goal_bands USING (goal_bucket)
GROUP BY goal_bucket, goal_bucket_label
