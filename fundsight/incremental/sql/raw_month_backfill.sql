-- uses: merged_campaigns
SELECT * FROM raw_campaigns WHERE (launched_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30') IS NOT TRUE
UNION ALL
SELECT * FROM merged_campaigns WHERE launched_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
