-- uses: banded_campaigns
SELECT
    *,
    100 * sum(campaigns) OVER (PARTITION BY main_category ORDER BY funded_from_pct DESC)
        / sum(campaigns) OVER (PARTITION BY main_category) AS reached_pct
FROM (
    SELECT
        main_category,
        greatest(0, least(200, 10 * floor(ratio_units / 1000)))::BIGINT AS funded_from_pct,
        count(*) AS campaigns,
        count(*) FILTER (is_successful) AS successful_campaigns
    FROM banded_campaigns
    WHERE funding_ratio IS NOT NULL
    GROUP BY ALL
)
