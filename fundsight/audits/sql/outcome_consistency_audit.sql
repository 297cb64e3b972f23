-- uses: stg_campaigns
SELECT
    launch_year,
    count(*) AS campaigns,
    count(*) FILTER (found[1]) AS successful_below_goal,
    count(*) FILTER (found[2]) AS failed_at_goal,
    count(*) FILTER (found[3]) AS money_without_backers,
    count(*) FILTER (found[4]) AS backers_without_money,
    count(*) FILTER (found[5]) AS created_after_launch,
    count(*) FILTER (list_contains(found, true)) AS contradictory_campaigns
FROM (
    SELECT launch_year, [
        state_raw = 1 AND goal_local > pledged_local,
        state_raw = 0 AND is_overfunded,
        backers_count = 0 AND pledged_local > 0,
        pledged_local = 0 AND backers_count > 0,
        launched_at_ts < created_at_ts
    ] AS found
    FROM stg_campaigns
)
GROUP BY launch_year
