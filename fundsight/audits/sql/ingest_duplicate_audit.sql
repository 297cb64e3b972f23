SELECT
    id,
    count(*) AS copies,
    count(DISTINCT shard_no) AS shards,
    count(DISTINCT row(state, if(isnan(goal), NULL, goal), if(isnan(pledged), NULL, pledged), backers_count))
        AS versions,
    first(state ORDER BY shard_no, row_no) AS first_state,
    last(state ORDER BY shard_no, row_no) AS last_state,
    coalesce(first_state, -1) NOT IN (0, 1) AND count(*) FILTER (state IN (0, 1)) > 0 AS outcome_lost
FROM campaign_shards
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
