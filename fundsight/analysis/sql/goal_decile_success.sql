-- uses: stg_campaigns
SELECT
    main_category,
    1 + 10 * smaller // n AS decile,
    min(goal_usd) AS min_goal_usd,
    max(goal_usd) AS max_goal_usd,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    100 * avg(state_raw) AS success_rate_pct
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY main_category ORDER BY goal_usd) - 1 AS smaller,
        count(*) OVER (PARTITION BY main_category) AS n
    FROM stg_campaigns
    WHERE goal_usd IS NOT NULL
)
GROUP BY main_category, decile
