-- uses: banded_campaigns
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(main_category) = 0, 'main_category', NULL),
        if(grouping(country_code) = 0, 'country_code', NULL),
        if(grouping(goal_bucket) = 0, 'goal_bucket', NULL),
        if(grouping(duration_bucket) = 0, 'duration_bucket', NULL),
        if(grouping(is_staff_pick) = 0, 'is_staff_pick', NULL)
    ), ''), 'all') AS grouped_by,
    main_category, country_code, goal_bucket, duration_bucket, is_staff_pick,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    100 * avg(state_raw) AS success_rate_pct,
    sum(pledged_cents) / 100 AS total_pledged_usd
FROM banded_campaigns
GROUP BY CUBE (main_category, country_code, goal_bucket, duration_bucket, is_staff_pick)
HAVING count(*) > 0
