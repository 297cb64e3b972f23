-- uses: stg_campaigns
SELECT
    grouping(main_category) = 1 AS is_total,
    main_category,
    count(goal_usd) AS campaigns,
    quantile_cont(goal_usd, 0.25) AS goal_q1,
    quantile_cont(goal_usd, 0.5) AS goal_median,
    quantile_cont(goal_usd, 0.75) AS goal_q3
FROM stg_campaigns
GROUP BY ROLLUP (main_category)
HAVING campaigns > 0
