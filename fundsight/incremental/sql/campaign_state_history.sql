-- Within a run, a row's place in the whole history and its place among equal rows differ by a constant.
WITH observed AS (
    SELECT id, crawled_at, state, staff_pick
    FROM campaign_updates
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, crawled_at ORDER BY update_id DESC) = 1
), runs AS (
    SELECT id, state, staff_pick, min(crawled_at) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY crawled_at)
            - row_number() OVER (PARTITION BY id, state, staff_pick ORDER BY crawled_at) AS island
        FROM observed
    )
    GROUP BY id, state, staff_pick, island
)
SELECT
    id, row_number() OVER in_time AS version_no, state, staff_pick,
    valid_from, lead(valid_from) OVER in_time AS valid_to, observations
FROM runs
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
