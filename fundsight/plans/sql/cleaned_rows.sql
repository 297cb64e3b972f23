-- The staged columns for each row of source_rows, whatever its state, and the row itself as source.
-- Casting a double through text rounds its shortest decimal form half away from zero.
WITH usable AS (
    SELECT
        source_rows AS source,
        * REPLACE (
            CASE WHEN isfinite(goal) THEN goal END AS goal,
            CASE WHEN isfinite(pledged) THEN pledged END AS pledged,
            CASE WHEN isfinite(usd_pledged) THEN usd_pledged END AS usd_pledged,
            CASE WHEN isfinite(fx_rate) THEN fx_rate END AS fx_rate,
            CASE WHEN isfinite(static_usd_rate) THEN static_usd_rate END AS static_usd_rate,
            CASE WHEN launched_at BETWEEN -9223372036 AND 9223372036
                THEN make_timestamp(launched_at * 1000000) END AS launched_at,
            CASE WHEN deadline BETWEEN -9223372036 AND 9223372036
                THEN make_timestamp(deadline * 1000000) END AS deadline,
            CASE WHEN created_at BETWEEN -9223372036 AND 9223372036
                THEN make_timestamp(created_at * 1000000) END AS created_at
        ),
        lower(regexp_replace(category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS whole_category,
        string_split(lower(category), '/') AS pieces
    FROM source_rows
)
SELECT
    source,
    id AS campaign_id,
    slug AS campaign_slug,
    name AS campaign_name,
    blurb AS campaign_blurb,
    whole_category AS category_slug,
    if(len(pieces) > 1, pieces[1], whole_category) AS main_category,
    pieces[2] AS sub_category,
    upper(regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS country_code,
    country_displayable_name AS country_name,
    language AS content_language,
    state AS state_raw,
    state = 1 AS is_successful,
    currency AS currency_code,
    goal::VARCHAR::DECIMAL(38, 2)::DOUBLE AS goal_local,
    pledged::VARCHAR::DECIMAL(38, 2)::DOUBLE AS pledged_local,
    usd_pledged::VARCHAR::DECIMAL(38, 2)::DOUBLE AS pledged_usd,
    converted_pledged_amount::DOUBLE AS pledged_usd_converted,
    (goal / if(usable.fx_rate > 0, usable.fx_rate, NULL))::VARCHAR::DECIMAL(38, 2)::DOUBLE AS goal_usd,
    (pledged / if(goal > 0, goal, NULL))::VARCHAR::DECIMAL(38, 4)::DOUBLE AS funding_ratio,
    coalesce(pledged >= goal AND goal > 0, false) AS is_overfunded,
    backers_count,
    (usd_pledged / if(backers_count > 0, backers_count, NULL))::VARCHAR::DECIMAL(38, 2)::DOUBLE
        AS avg_pledge_usd_per_backer,
    usable.fx_rate::VARCHAR::DECIMAL(38, 6)::DOUBLE AS fx_rate,
    usable.static_usd_rate::VARCHAR::DECIMAL(38, 6)::DOUBLE AS static_usd_rate,
    launched_at AS launched_at_ts,
    launched_at::DATE AS launched_date,
    year(launched_at) AS launch_year,
    month(launched_at) AS launch_month,
    deadline AS deadline_ts,
    deadline::DATE AS deadline_date,
    deadline::DATE - launched_at::DATE AS campaign_duration_days,
    created_at AS created_at_ts,
    staff_pick AS is_staff_pick,
    spotlight AS is_spotlight
FROM usable
