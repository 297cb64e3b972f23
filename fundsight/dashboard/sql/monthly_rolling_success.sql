-- uses: banded_campaigns
WITH months AS (
    SELECT
        main_category,
        date_trunc('month', launched_date)::DATE AS month_start,
        count(*) AS launches,
        sum(state_raw) AS successes,
        sum(pledged_cents) AS cents
    FROM banded_campaigns
    WHERE launched_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.main_category,
    own.month_start,
    own.launches AS month_campaigns,
    (sum(past.launches) FILTER (date_diff('month', past.month_start, own.month_start) < 12))::BIGINT
        AS trailing_campaigns,
    (sum(past.successes) FILTER (date_diff('month', past.month_start, own.month_start) < 12))::BIGINT
        AS trailing_successes,
    100 * trailing_successes / trailing_campaigns AS trailing_success_rate_pct,
    coalesce(sum(past.cents), 0) / 100 AS cumulative_pledged_usd
FROM months AS own
JOIN months AS past ON past.main_category IS NOT DISTINCT FROM own.main_category AND past.month_start <= own.month_start
GROUP BY own.main_category, own.month_start, own.launches
