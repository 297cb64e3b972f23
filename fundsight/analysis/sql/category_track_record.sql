-- The definition itself, pair by pair: fit for small tables only.
-- uses: stg_campaigns
WITH runs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, campaign_id, category_slug, launched_at_ts, deadline_ts, is_successful
    FROM stg_campaigns
    WHERE campaign_duration_days BETWEEN 1 AND 120
)
SELECT
    own.campaign_id, own.category_slug, own.launched_at_ts, own.is_successful,
    count(ended.row_no) AS prior_campaigns,
    count(*) FILTER (ended.is_successful) AS prior_successes,
    100 * avg(ended.is_successful::INT) AS prior_success_rate_pct
FROM runs AS own
LEFT JOIN runs AS ended ON ended.category_slug IS NOT DISTINCT FROM own.category_slug
    AND ended.deadline_ts < own.launched_at_ts AND ended.deadline_ts >= own.launched_at_ts - INTERVAL 365 DAY
GROUP BY own.row_no, own.campaign_id, own.category_slug, own.launched_at_ts, own.is_successful
