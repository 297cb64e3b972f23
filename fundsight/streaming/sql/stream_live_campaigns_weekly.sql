-- uses: crawled_rows as source_rows, cleaned_rows
SELECT
    make_timestamp(epoch_us(source.crawled_at))::DATE - days_back::INT AS period_start,
    main_category,
    count(DISTINCT campaign_id) AS live_campaigns,
    count(DISTINCT campaign_id) FILTER (is_staff_pick) AS staff_picks
FROM cleaned_rows, range(7) AS offsets (days_back)
WHERE campaign_id IS NOT NULL AND state_raw = 2
    AND epoch_us(source.arrived_at) - epoch_us(source.crawled_at) <= 72 * 3600000000
GROUP BY ALL
