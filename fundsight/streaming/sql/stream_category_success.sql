-- uses: latest_crawls as source_rows, banded_campaigns
SELECT
    main_category,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    100 * avg(state_raw) AS success_rate_pct,
    sum(pledged_cents) / 100 AS total_pledged_usd
FROM banded_campaigns
GROUP BY main_category
