-- uses: stg_campaigns
SELECT
    main_category,
    launch_year,
    rank() OVER (PARTITION BY main_category, launch_year ORDER BY pledged_usd DESC) AS pledged_rank,
    campaign_id,
    campaign_name,
    pledged_usd,
    is_successful,
    100 * pledged_usd / sum(pledged_usd) OVER (PARTITION BY main_category, launch_year) AS share_pct
FROM stg_campaigns
WHERE pledged_usd > 0
QUALIFY pledged_rank <= 10
