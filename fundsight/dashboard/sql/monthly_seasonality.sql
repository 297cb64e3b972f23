-- uses: stg_campaigns
WITH complete AS (
    SELECT launch_year, count(*) AS launches FROM stg_campaigns GROUP BY ALL HAVING count(DISTINCT launch_month) = 12
)
SELECT
    launch_month,
    count(*) AS total_campaigns,
    100 * avg(state_raw) AS success_rate_pct,
    (SELECT count(*) FROM complete) AS full_years,
    sum(12 / launches) / (SELECT count(*) FROM complete) AS volume_index
FROM stg_campaigns LEFT JOIN complete USING (launch_year)
WHERE launch_month IS NOT NULL
GROUP BY launch_month
