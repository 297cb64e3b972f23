-- uses: merged_campaigns
SELECT id, 'added' AS change, NULL::VARCHAR AS changed_columns, 0::BIGINT AS old_rows
FROM merged_campaigns ANTI JOIN raw_campaigns USING (id)
WHERE id IS NOT NULL
UNION ALL
SELECT id, 'removed', NULL, count(*)
FROM raw_campaigns ANTI JOIN merged_campaigns USING (id)
WHERE id IS NOT NULL
GROUP BY id
UNION ALL
SELECT id, 'changed', concat_ws(
    ',',
    max('state') FILTER (stored.state IS DISTINCT FROM fresh.state),
    max('goal') FILTER (if(isnan(stored.goal), NULL, stored.goal) IS DISTINCT FROM fresh.goal),
    max('pledged') FILTER (if(isnan(stored.pledged), NULL, stored.pledged) IS DISTINCT FROM fresh.pledged),
    max('backers_count') FILTER (stored.backers_count IS DISTINCT FROM fresh.backers_count),
    max('staff_pick') FILTER (stored.staff_pick IS DISTINCT FROM fresh.staff_pick),
    max('category') FILTER (stored.category IS DISTINCT FROM fresh.category),
    max('country') FILTER (stored.country IS DISTINCT FROM fresh.country)
) AS differing, count(*)
FROM raw_campaigns AS stored JOIN merged_campaigns AS fresh USING (id)
GROUP BY id
HAVING differing != ''
