-- uses: merged_campaigns
SELECT * FROM raw_campaigns
UNION ALL
SELECT * FROM merged_campaigns ANTI JOIN raw_campaigns USING (id) WHERE id IS NOT NULL
