-- uses: stg_campaigns
SELECT
    main_category,
    measure,
    len(amounts) AS campaigns,
    amounts[ceil(campaigns / 100)::BIGINT] AS low_limit,
    amounts[ceil(99 * campaigns / 100)::BIGINT] AS high_limit,
    list_median(amounts) AS median,
    list_avg(amounts) AS plain_mean,
    list_avg([least(greatest(amount, low_limit), high_limit) FOR amount IN amounts]) AS clipped_mean
FROM (
    SELECT main_category, measure, list(amount ORDER BY amount) AS amounts
    FROM stg_campaigns UNPIVOT (amount FOR measure IN (goal_usd, pledged_usd, funding_ratio))
    GROUP BY main_category, measure
)
