-- uses: banded_campaigns
SELECT
    country_code,
    country_name,
    count(*) AS total_campaigns,
    count(*) FILTER (is_successful) AS successful_campaigns,
    round(10000 * successful_campaigns / total_campaigns) / 100 AS success_rate_pct,
    round(sum(goal_cents) / count(goal_cents)) / 100 AS avg_goal_usd,
    round(sum(pledged_cents) / count(pledged_cents)) / 100 AS avg_pledged_usd,
    sum(pledged_cents) / 100 AS total_pledged_usd,
    round(sum(pledged_cents - goal_cents) / count(pledged_cents - goal_cents)) / 100 AS avg_pledged_minus_goal_usd,
    round(sum(ratio_units) / count(ratio_units)) / 10000 AS avg_funding_ratio,
    round(10 * sum(backers_count) / count(backers_count)) / 10 AS avg_backers,
    sum(backers_count)::BIGINT AS total_backers,
    count(*) FILTER (is_staff_pick) AS staff_pick_count,
    (
        SELECT main_category
        FROM banded_campaigns AS same_code
        WHERE same_code.country_code = country.country_code
        GROUP BY main_category
        ORDER BY count(*) DESC, main_category NULLS LAST
        LIMIT 1
    ) AS top_category
FROM banded_campaigns AS country
GROUP BY country_code, country_name
HAVING count(*) >= 10
