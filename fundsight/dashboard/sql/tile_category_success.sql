-- uses: stg_campaigns
SELECT
    main_category,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct
FROM stg_campaigns
GROUP BY main_category
