-- uses: banded_campaigns
WITH worded AS (
    SELECT
        state_raw,
        avg(state_raw) OVER (PARTITION BY main_category, goal_bucket) AS usual,
        regexp_split_to_array(lower(concat(campaign_name, ' ', campaign_blurb)), '[^\pL\pM]+') AS words
    FROM banded_campaigns
)
SELECT
    word,
    count(*) AS total_campaigns,
    sum(state_raw)::BIGINT AS successful_campaigns,
    100 * avg(state_raw) AS success_rate_pct,
    100 * avg(usual) AS expected_rate_pct,
    sum(state_raw - usual) / nullif(sqrt(sum(usual * (1 - usual))), 0) AS z_score
FROM (SELECT state_raw, usual, unnest(list_distinct(words)) AS word FROM worded)
WHERE word != ''
GROUP BY word
HAVING count(*) >= 30
