-- uses: stg_campaigns
SELECT
    currency_code,
    count(*) AS campaigns,
    count(*) FILTER (comparable) AS comparable_campaigns,
    avg(goal_usd) FILTER (comparable) AS avg_goal_divided,
    avg(goal_local * fx_rate) FILTER (comparable) AS avg_goal_multiplied,
    count(*) FILTER (comparable AND len(edges_between) > 0) AS band_changes
FROM (
    SELECT
        *,
        goal_usd IS NOT NULL AND fx_rate > 0 AS comparable,
        [
            edge FOR edge IN [1000, 5000, 10000, 25000, 50000, 100000]
            IF (goal_usd < edge) != (goal_local * fx_rate < edge)
        ] AS edges_between
    FROM stg_campaigns
)
GROUP BY currency_code
