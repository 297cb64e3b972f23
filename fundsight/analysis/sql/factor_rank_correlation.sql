-- uses: stg_campaigns
WITH complete AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, figures
    FROM (
        SELECT [goal_usd, campaign_duration_days, is_staff_pick::INT, backers_count, pledged_usd, state_raw] AS figures
        FROM stg_campaigns
    )
    WHERE list_count(figures) = 6
), variables AS (
    SELECT
        unnest(range(1, 7)) AS place,
        unnest(['goal_usd', 'campaign_duration_days', 'is_staff_pick', 'backers_count', 'pledged_usd', 'is_successful'])
            AS title
), ranked AS (
    SELECT
        row_no,
        place,
        rank() OVER (PARTITION BY place ORDER BY figures[place])
            + (count(*) OVER (PARTITION BY place, figures[place]) - 1) / 2 AS mean_rank
    FROM complete, variables
), coefficients AS (
    SELECT a.place AS first_place, b.place AS second_place, corr(a.mean_rank, b.mean_rank) AS coefficient
    FROM ranked AS a JOIN ranked AS b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY ALL
)
SELECT
    a.title AS first_variable,
    b.title AS second_variable,
    (SELECT count(*) FROM complete) AS campaigns,
    if(isfinite(coefficient), coefficient, NULL) AS rank_correlation
FROM variables AS a
JOIN variables AS b ON a.place < b.place
LEFT JOIN coefficients ON first_place = a.place AND second_place = b.place
