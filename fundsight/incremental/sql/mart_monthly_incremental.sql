-- The monthly mart rebuilt from nothing, with the merged table as staging's source.
-- uses: raw_upsert as source_rows, mart_monthly_trends
SELECT * FROM mart_monthly_trends
