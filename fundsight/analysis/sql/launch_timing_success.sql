-- uses: stg_campaigns
SELECT
    isodow(launched_at_ts) AS launch_weekday,
    hour(launched_at_ts) AS launch_hour,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    100 * avg(state_raw) AS success_rate_pct,
    100 * avg(category_rate) AS expected_rate_pct
FROM (
    SELECT *, avg(state_raw) OVER (PARTITION BY main_category) AS category_rate
    FROM stg_campaigns
    WHERE launched_at_ts IS NOT NULL
)
GROUP BY ALL
