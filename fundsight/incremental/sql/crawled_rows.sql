-- Each distinct update, with its campaign in the raw schema.
SELECT DISTINCT
    update_id, crawled_at, arrived_at,
    id, name, blurb, category, country, country_displayable_name, state,
    if(isnan(goal), NULL, goal) AS goal,
    if(isnan(pledged), NULL, pledged) AS pledged,
    if(isnan(usd_pledged), NULL, usd_pledged) AS usd_pledged,
    converted_pledged_amount, currency, backers_count, launched_at,
    CASE WHEN launched_at BETWEEN -9223372036 AND 9223372036
        THEN make_timestamp(launched_at * 1000000)::DATE END AS launched_date,
    deadline, created_at, staff_pick, spotlight,
    if(isnan(fx_rate), NULL, fx_rate) AS fx_rate,
    if(isnan(static_usd_rate), NULL, static_usd_rate) AS static_usd_rate,
    if(isnan(ratio), NULL, ratio) AS ratio,
    language, slug
FROM campaign_updates
