-- uses: banded_campaigns
WITH cells AS (
    SELECT
        main_category, country_code, goal_bucket,
        count(*) AS n,
        count(*) FILTER (is_successful) AS k,
        k / n AS p,
        1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM banded_campaigns
    WHERE goal_usd IS NOT NULL
    GROUP BY main_category, country_code, goal_bucket
)
SELECT
    main_category, country_code, goal_bucket,
    n AS total_campaigns,
    k AS successful_campaigns,
    if(k = 0, 0, 100 * (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS low_pct,
    if(k = n, 100, 100 * (p + z * z / (2 * n) + margin) / (1 + z * z / n)) AS high_pct,
    CASE WHEN low_pct > overall THEN 'above' WHEN high_pct < overall THEN 'below' ELSE 'unclear' END AS verdict
FROM cells, (SELECT 100 * sum(k) / sum(n) AS overall FROM cells)
