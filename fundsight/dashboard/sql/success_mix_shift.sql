-- uses: stg_campaigns
WITH figures AS (
    SELECT
        launch_year,
        main_category,
        count(*) / sum(count(*)) OVER (PARTITION BY launch_year) AS share,
        100 * avg(state_raw) AS rate
    FROM stg_campaigns
    WHERE launch_year IS NOT NULL
    GROUP BY launch_year, main_category
),
paired AS (
    SELECT
        coalesce(later.launch_year, earlier.launch_year + 1) AS launch_year,
        coalesce(later.main_category, earlier.main_category) AS main_category,
        100 * (coalesce(later.share, 0) - coalesce(earlier.share, 0)) AS share_change,
        share_change / 100 * list_avg([later.rate, earlier.rate]) AS mix_effect,
        coalesce((later.rate - earlier.rate) * (later.share + earlier.share) / 2, 0) AS rate_effect
    FROM figures AS later
    FULL JOIN figures AS earlier
        ON later.launch_year = earlier.launch_year + 1
        AND later.main_category IS NOT DISTINCT FROM earlier.main_category
)
SELECT *
FROM paired
WHERE launch_year IN (SELECT launch_year FROM figures INTERSECT SELECT launch_year + 1 FROM figures)
