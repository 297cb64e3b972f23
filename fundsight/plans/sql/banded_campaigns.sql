-- Staged rows with their bands, and with their amounts as integers in the last decimal place.
-- A mean of such integers meets a rounding tie exactly, so round() settles it away from zero.
-- uses: stg_campaigns
SELECT
    *,
    round(goal_usd * 100)::HUGEINT AS goal_cents,
    round(pledged_usd * 100)::HUGEINT AS pledged_cents,
    round(funding_ratio * 10000)::HUGEINT AS ratio_units,
    ['1_under_1k', '2_1k_to_5k', '3_5k_to_10k', '4_10k_to_25k', '5_25k_to_50k', '6_50k_to_100k', '7_over_100k'][
        1 + (goal_usd >= 1000)::INT + (goal_usd >= 5000)::INT + (goal_usd >= 10000)::INT
        + (goal_usd >= 25000)::INT + (goal_usd >= 50000)::INT + (goal_usd >= 100000)::INT
    ] AS goal_bucket,
    CASE
        WHEN campaign_duration_days BETWEEN 1 AND 7 THEN '1_1_to_7_days'
        WHEN campaign_duration_days BETWEEN 8 AND 14 THEN '2_8_to_14_days'
        WHEN campaign_duration_days BETWEEN 15 AND 21 THEN '3_15_to_21_days'
        WHEN campaign_duration_days BETWEEN 22 AND 30 THEN '4_22_to_30_days'
        WHEN campaign_duration_days BETWEEN 31 AND 45 THEN '5_31_to_45_days'
        WHEN campaign_duration_days BETWEEN 46 AND 60 THEN '6_46_to_60_days'
        WHEN campaign_duration_days BETWEEN 61 AND 120 THEN '7_over_60_days'
    END AS duration_bucket
FROM stg_campaigns
