-- uses: mart_monthly_trends
SELECT
    later.launch_year,
    later.launch_month,
    later.total_campaigns,
    later.success_rate_pct,
    earlier.total_campaigns AS prior_campaigns,
    earlier.success_rate_pct AS prior_success_rate_pct,
    round(10000 * (later.total_campaigns - prior_campaigns) / prior_campaigns) / 100 AS campaigns_change_pct,
    round(later.success_rate_pct - prior_success_rate_pct, 2) AS success_rate_change
FROM mart_monthly_trends AS later
LEFT JOIN mart_monthly_trends AS earlier ON earlier.month_start + INTERVAL 1 YEAR = later.month_start
