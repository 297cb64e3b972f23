-- Every row of the listed shards, in the source columns' types.
WITH drifted AS (
    SELECT * REPLACE (
        try_cast(round(state) AS BIGINT) AS state,
        try_cast(round(backers_count) AS BIGINT) AS backers_count,
        try_cast(round(converted_pledged_amount) AS BIGINT) AS converted_pledged_amount,
        try_cast(round(launched_at) AS BIGINT) AS launched_at,
        try_cast(round(deadline) AS BIGINT) AS deadline,
        goal::DOUBLE AS goal
    )
    FROM drifted_shards
)
SELECT * REPLACE (
    if(isnan(goal), NULL, goal) AS goal,
    if(isnan(pledged), NULL, pledged) AS pledged,
    if(isnan(usd_pledged), NULL, usd_pledged) AS usd_pledged,
    if(isnan(fx_rate), NULL, fx_rate) AS fx_rate,
    if(isnan(static_usd_rate), NULL, static_usd_rate) AS static_usd_rate,
    if(isnan(ratio), NULL, ratio) AS ratio
)
FROM (SELECT *, 1 AS table_no FROM campaign_shards UNION ALL BY NAME SELECT *, 2 AS table_no FROM drifted)
WHERE shard_no IN (SELECT shard_no FROM shard_list)
