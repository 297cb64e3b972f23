-- Each pick is set against the non-picks of its stratum, which weights the strata by their picks.
-- uses: banded_campaigns
SELECT
    main_category,
    count(*) FILTER (is_staff_pick) AS picks,
    count(*) FILTER (NOT is_staff_pick) AS non_picks,
    100 * (avg(state_raw) FILTER (is_staff_pick) - avg(state_raw) FILTER (NOT is_staff_pick)) AS raw_lift_pct,
    raw_lift_pct / 100 / nullif(sqrt(var_pop(state_raw) * count(*) / nullif(picks * non_picks, 0)), 0) AS z_score,
    count(peer_rate) FILTER (is_staff_pick) AS matched_picks,
    100 * avg(state_raw - peer_rate) FILTER (is_staff_pick) AS adjusted_lift_pct
FROM (
    SELECT *, avg(state_raw) FILTER (NOT is_staff_pick) OVER stratum AS peer_rate
    FROM banded_campaigns
    WHERE is_staff_pick IS NOT NULL
    WINDOW stratum AS (PARTITION BY main_category, goal_bucket, duration_bucket)
)
GROUP BY main_category
