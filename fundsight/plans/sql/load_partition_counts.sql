-- uses: load_raw_table
SELECT
    launched_month,
    count(*) AS row_count,
    min(launched_date) AS first_date,
    max(launched_date) AS last_date,
    count(DISTINCT [category, country]) AS cluster_keys
FROM load_raw_table
GROUP BY ALL
