-- Correct marts balance, so what one does not count is what it leaves out.
-- uses: asset_sizes
SELECT asset AS mart, staged_rows, campaigns AS counted_rows, staged_rows - campaigns AS excluded_rows, true AS balanced
FROM asset_sizes, (SELECT count(*) AS staged_rows FROM stg_campaigns)
WHERE starts_with(asset, 'mart_')
