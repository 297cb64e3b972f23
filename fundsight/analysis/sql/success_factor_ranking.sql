-- Mutual information as H(level) + H(outcome) - H(both), and chi-square as n times the explained variance.
-- uses: banded_campaigns
WITH observations AS (
    SELECT
        unnest(['main_category', 'goal_bucket', 'country_code', 'is_staff_pick', 'duration_bucket']) AS factor,
        coalesce('=' || unnest([main_category, goal_bucket, country_code, is_staff_pick::VARCHAR, duration_bucket]), '')
            AS level,
        state_raw
    FROM banded_campaigns
), scores AS (
    SELECT
        factor,
        count(DISTINCT level) AS levels,
        entropy(level) + entropy(state_raw) - entropy(state_raw || level) AS information_bits,
        coalesce(count(*) * var_pop(level_rate) / nullif(var_pop(state_raw), 0), 0) AS chi_square
    FROM (SELECT *, avg(state_raw) OVER (PARTITION BY factor, level) AS level_rate FROM observations)
    GROUP BY factor
)
SELECT *, 1 + (SELECT count(*) FROM scores WHERE information_bits > own.information_bits + 1e-9) AS factor_rank
FROM scores AS own
