-- uses: crawled_rows as source_rows, cleaned_rows
SELECT
    crawl_date, main_category,
    count(*) AS steps, count(DISTINCT campaign_id) AS campaigns, sum(gain)::BIGINT AS net_backers
FROM (
    SELECT
        make_timestamp(epoch_us(source.crawled_at))::DATE AS crawl_date,
        main_category,
        campaign_id,
        backers_count - lag(backers_count) OVER in_time AS gain
    FROM cleaned_rows
    WHERE campaign_id IS NOT NULL AND backers_count IS NOT NULL
    WINDOW in_time AS (PARTITION BY campaign_id ORDER BY source.crawled_at, source.update_id)
)
WHERE gain IS NOT NULL
GROUP BY ALL
