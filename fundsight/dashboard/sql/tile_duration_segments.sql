-- uses: banded_campaigns
SELECT
    segment_by,
    segment,
    duration_bucket,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct
FROM (
    SELECT 'main_category' AS segment_by, main_category AS segment, duration_bucket, is_successful FROM banded_campaigns
    UNION ALL
    SELECT 'country_code', country_code, duration_bucket, is_successful FROM banded_campaigns
)
WHERE duration_bucket IS NOT NULL
GROUP BY segment_by, segment, duration_bucket
