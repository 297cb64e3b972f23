-- uses: raw_rows as source_rows, cleaned_rows
WITH examined AS (
    SELECT *, campaign_id IS NULL OR coalesce(state_raw, -1) NOT IN (0, 1) AS dropped FROM cleaned_rows
)
SELECT
    source.id, source.state, source.category, source.country, dropped,
    concat_ws(
        ',',
        if(campaign_id IS NULL, 'null_id', NULL),
        if(coalesce(state_raw, -1) NOT IN (0, 1), 'not_final', NULL),
        if(NOT dropped AND count(*) OVER (PARTITION BY campaign_id, dropped) > 1, 'repeated_id', NULL),
        if(NOT dropped AND main_category IS NULL, 'null_category', NULL),
        if(NOT dropped AND country_code IS NULL, 'null_country', NULL),
        if(NOT dropped AND campaign_duration_days < 1, 'duration_below_1', NULL),
        if(NOT dropped AND campaign_duration_days > 120, 'duration_above_120', NULL)
    ) AS reasons
FROM examined
QUALIFY reasons != ''
