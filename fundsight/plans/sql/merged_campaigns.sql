-- The first sighting of each id, in the raw schema.
-- uses: dump_rows
SELECT
    id, name, blurb, category, country, country_displayable_name, state, goal, pledged, usd_pledged,
    converted_pledged_amount, currency, backers_count, launched_at,
    CASE WHEN launched_at BETWEEN -9223372036 AND 9223372036
        THEN make_timestamp(launched_at * 1000000)::DATE END AS launched_date,
    deadline, created_at, staff_pick, spotlight, fx_rate, static_usd_rate, ratio, language, slug
FROM dump_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY shard_no, row_no, table_no) = 1
