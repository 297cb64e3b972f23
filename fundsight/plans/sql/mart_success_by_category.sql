-- uses: banded_campaigns
SELECT
    main_category,
    sub_category,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    total_campaigns - successful_campaigns AS failed_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct,
    round(sum(pledged_cents) / count(pledged_cents)) / 100 AS avg_pledged_usd,
    round(sum(goal_cents) / count(goal_cents)) / 100 AS avg_goal_usd,
    round(sum(ratio_units) / count(ratio_units)) / 10000 AS avg_funding_ratio,
    sum(pledged_cents) / 100 AS total_pledged_usd,
    count(*) FILTER (is_staff_pick) AS staff_pick_count,
    round(10000 * staff_pick_count / total_campaigns) / 100 AS staff_pick_rate_pct,
    round(10 * sum(backers_count) / count(backers_count)) / 10 AS avg_backers,
    sum(backers_count)::BIGINT AS total_backers,
    round(10 * sum(campaign_duration_days) / count(campaign_duration_days)) / 10 AS avg_duration_days,
    round(10000 * sum(state_raw) FILTER (is_staff_pick) / staff_pick_count) / 100 AS staff_pick_success_rate_pct,
    round(10000 * sum(state_raw) FILTER (NOT is_staff_pick) / count(*) FILTER (NOT is_staff_pick)) / 100
        AS non_staff_pick_success_rate_pct
FROM banded_campaigns
GROUP BY main_category, sub_category
