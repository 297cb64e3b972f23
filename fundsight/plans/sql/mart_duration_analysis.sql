-- uses: banded_campaigns
SELECT
    duration_bucket,
    ['1–7 days', '8–14 days', '15–21 days', '22–30 days', '31–45 days', '46–60 days', 'Over 60 days'][
        duration_bucket[1]::INT
    ] AS duration_bucket_label,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct,
    round(sum(goal_cents) / count(goal_cents)) / 100 AS avg_goal_usd,
    round(sum(pledged_cents) / count(pledged_cents)) / 100 AS avg_pledged_usd,
    round(10 * sum(backers_count) / count(backers_count)) / 10 AS avg_backers,
    round(sum(ratio_units) / count(ratio_units)) / 10000 AS avg_funding_ratio
FROM banded_campaigns
WHERE duration_bucket IS NOT NULL
GROUP BY duration_bucket
