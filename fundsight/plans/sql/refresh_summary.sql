-- What a full run stores, when the merged shards take the raw table's place.
-- uses: merged_campaigns as raw_campaigns, asset_sizes, check_staging, check_marts
SELECT *, (
    SELECT count(*)
    FROM (FROM check_staging UNION ALL FROM check_marts) AS results
    WHERE results.asset = asset_sizes.asset AND NOT passed
) AS failed_checks
FROM asset_sizes
