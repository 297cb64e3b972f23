-- The definition itself, pair by pair: fit for small tables only.
-- uses: stg_campaigns
WITH runs AS (SELECT * FROM stg_campaigns WHERE campaign_duration_days BETWEEN 1 AND 120)
SELECT campaign_id, main_category, launched_at_ts, is_successful, (
    SELECT count(*)
    FROM runs AS rival
    WHERE rival.main_category IS NOT DISTINCT FROM own.main_category
        AND rival.launched_at_ts < own.launched_at_ts AND own.launched_at_ts < rival.deadline_ts
) AS running_rivals
FROM runs AS own
