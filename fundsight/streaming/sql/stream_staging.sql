-- uses: crawled_rows as source_rows, cleaned_rows
SELECT source.update_id, source.crawled_at, * EXCLUDE (source)
FROM cleaned_rows
WHERE campaign_id IS NOT NULL AND state_raw IN (0, 1)
