-- uses: banded_campaigns
WITH sides AS (
    SELECT
        main_category AS category,
        is_staff_pick AS picked,
        count(*) AS campaigns,
        round(10000 * sum(state_raw) / count(*)) AS rate_hundredths,
        round(sum(ratio_units) / count(ratio_units)) / 10000 AS ratio,
        round(10 * sum(backers_count) / count(backers_count)) AS backer_tenths,
        round(sum(pledged_cents) / count(pledged_cents)) / 100 AS pledged
    FROM banded_campaigns
    GROUP BY ALL
)
SELECT
    main_category,
    pick.campaigns AS staff_pick_campaigns,
    pick.rate_hundredths / 100 AS staff_pick_success_rate_pct,
    pick.ratio AS staff_pick_avg_funding_ratio,
    pick.backer_tenths / 10 AS staff_pick_avg_backers,
    pick.pledged AS staff_pick_avg_pledged_usd,
    other.campaigns AS non_pick_campaigns,
    other.rate_hundredths / 100 AS non_pick_success_rate_pct,
    other.ratio AS non_pick_avg_funding_ratio,
    other.backer_tenths / 10 AS non_pick_avg_backers,
    other.pledged AS non_pick_avg_pledged_usd,
    (pick.rate_hundredths - other.rate_hundredths) / 100 AS success_rate_lift_pct,
    (pick.backer_tenths - other.backer_tenths) / 10 AS backer_lift
FROM (SELECT DISTINCT main_category FROM banded_campaigns)
LEFT JOIN sides AS pick ON pick.category IS NOT DISTINCT FROM main_category AND pick.picked
LEFT JOIN sides AS other ON other.category IS NOT DISTINCT FROM main_category AND NOT other.picked
