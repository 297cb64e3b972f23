-- uses: banded_campaigns
SELECT
    launch_year,
    launch_month,
    date_trunc('month', min(launched_date))::DATE AS month_start,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct,
    sum(pledged_cents) / 100 AS total_pledged_usd,
    round(sum(pledged_cents) / count(pledged_cents)) / 100 AS avg_pledged_usd,
    round(sum(goal_cents) / count(goal_cents)) / 100 AS avg_goal_usd,
    round(10 * sum(backers_count) / count(backers_count)) / 10 AS avg_backers,
    count(*) FILTER (is_staff_pick) AS staff_picks
FROM banded_campaigns
WHERE launched_date IS NOT NULL
GROUP BY launch_year, launch_month
