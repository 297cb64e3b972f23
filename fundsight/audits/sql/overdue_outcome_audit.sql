-- uses: raw_rows as source_rows, cleaned_rows
SELECT
    date_trunc('month', launched_date)::DATE AS month_start,
    count(*) FILTER (state_raw < 2) AS finished_campaigns,
    count(*) FILTER (state_raw = 2) AS overdue_campaigns,
    100 * avg(state_raw) FILTER (state_raw < 2) AS success_rate_pct,
    100 * avg((state_raw = 1)::INT) AS lowest_rate_pct,
    100 * avg((state_raw > 0)::INT) AS highest_rate_pct
FROM cleaned_rows
WHERE campaign_id IS NOT NULL AND (state_raw IN (0, 1) OR (state_raw = 2 AND deadline_date < DATE '2023-01-01'))
GROUP BY ALL
HAVING overdue_campaigns > 0
