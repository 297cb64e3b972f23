-- uses: mart_monthly_trends
SELECT month_start, coalesce(total_campaigns, 0) AS total_campaigns, success_rate_pct, avg_pledged_usd
FROM (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM mart_monthly_trends
)
LEFT JOIN mart_monthly_trends USING (month_start)
