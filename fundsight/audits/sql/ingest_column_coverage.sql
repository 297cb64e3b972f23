WITH stored AS (
    SELECT 'campaign_shards' AS source_table, column_name, column_type FROM (DESCRIBE campaign_shards)
    UNION ALL
    SELECT 'drifted_shards', column_name, column_type FROM (DESCRIBE drifted_shards)
), cells AS (
    SELECT 'campaign_shards' AS source_table, *
    FROM (SELECT shard_no AS shard, COLUMNS(*)::VARCHAR FROM campaign_shards)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (shard))))
    UNION ALL
    SELECT 'drifted_shards', *
    FROM (SELECT shard_no AS shard, COLUMNS(*)::VARCHAR FROM drifted_shards)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (shard))))
), filled AS (
    SELECT source_table, shard, column_name, count(*) AS filled_rows
    FROM cells JOIN stored USING (source_table, column_name)
    WHERE column_type != 'DOUBLE' OR cell NOT IN ('nan', '-nan')
    GROUP BY ALL
), wanted AS (
    SELECT source_table, shard, filled_rows AS row_count, declared.column_name, declared.column_type
    FROM filled, (DESCRIBE raw_campaigns) AS declared
    WHERE filled.column_name = 'row_no' AND declared.column_name != 'launched_date'
)
SELECT
    source_table,
    shard AS shard_no,
    column_name,
    CASE WHEN stored.column_type = wanted.column_type THEN 'ok'
        WHEN stored.column_type IS NULL THEN 'absent' ELSE 'retyped' END AS status,
    row_count,
    row_count - coalesce(filled_rows, 0) AS null_rows
FROM wanted
LEFT JOIN stored USING (source_table, column_name)
LEFT JOIN filled USING (source_table, shard, column_name)
