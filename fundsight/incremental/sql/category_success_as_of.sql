-- uses: known_rows as source_rows, cleaned_rows
SELECT
    source.known_on,
    main_category,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    100 * avg(state_raw) AS success_rate_pct
FROM cleaned_rows
WHERE campaign_id IS NOT NULL AND state_raw IN (0, 1)
GROUP BY ALL
