-- uses: stg_campaigns
SELECT
    country_code,
    main_category,
    rank() OVER (PARTITION BY country_code ORDER BY count(*) DESC) AS category_rank,
    count(*) AS campaigns,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share_pct,
    100 * avg(state_raw) AS success_rate_pct
FROM stg_campaigns
GROUP BY country_code, main_category
QUALIFY category_rank <= 3
