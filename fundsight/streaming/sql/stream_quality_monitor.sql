-- uses: crawled_rows as source_rows, cleaned_rows
SELECT
    make_timestamp(epoch_us(source.crawled_at))::DATE AS crawl_date,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS updates,
    count(*) FILTER (epoch_us(source.arrived_at) - epoch_us(source.crawled_at) > 24 * 3600000000) AS late_updates,
    count(*) - count(campaign_id) AS null_ids,
    count(*) - count(main_category) AS null_categories,
    count(*) - count(country_code) AS null_countries,
    count(*) FILTER (campaign_duration_days NOT BETWEEN 1 AND 120) AS bad_durations
FROM cleaned_rows
JOIN (SELECT update_id, count(*) AS copies FROM campaign_updates GROUP BY update_id) ON update_id = source.update_id
GROUP BY crawl_date
