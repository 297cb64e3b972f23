-- uses: raw_rows as source_rows, cleaned_rows
WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (source)
    FROM cleaned_rows
    WHERE campaign_id IS NOT NULL AND goal_usd > 0 AND campaign_duration_days BETWEEN 1 AND 120
), pairs AS (
    SELECT
        live.row_no, past.campaign_id AS match_id, past.deadline_ts, past.is_successful, past.pledged_usd,
        (greatest(live.goal_usd, past.goal_usd) / least(live.goal_usd, past.goal_usd))
        * (greatest(live.campaign_duration_days, past.campaign_duration_days)
            / least(live.campaign_duration_days, past.campaign_duration_days)) AS distance
    FROM usable AS live
    JOIN usable AS past
        ON past.category_slug IS NOT DISTINCT FROM live.category_slug
        AND past.country_code IS NOT DISTINCT FROM live.country_code
    WHERE live.state_raw = 2 AND past.state_raw IN (0, 1)
        AND past.campaign_id <> live.campaign_id AND past.deadline_ts < live.launched_at_ts
), nearest AS (
    SELECT *, row_number() OVER (
        PARTITION BY row_no
        ORDER BY distance, deadline_ts DESC, match_id, is_successful DESC, pledged_usd DESC NULLS LAST
    ) AS match_rank
    FROM pairs
    QUALIFY match_rank <= 10
)
SELECT
    campaign_id, match_rank, match_id, distance,
    nearest.is_successful AS match_successful, nearest.pledged_usd AS match_pledged_usd
FROM usable LEFT JOIN nearest USING (row_no)
WHERE state_raw = 2
