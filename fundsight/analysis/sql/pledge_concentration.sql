-- uses: banded_campaigns
SELECT
    main_category,
    n AS campaigns,
    total / 100 AS total_pledged_usd,
    sum((n + 1 - 2 * place) * pledged_cents) / nullif(n * total, 0) AS gini,
    100 * sum(pledged_cents) FILTER (place <= ceil(n / 100)) / nullif(total, 0) AS top_percent_share_pct,
    min(place) FILTER (total > 0 AND 2 * so_far >= total) AS campaigns_for_half
FROM (
    SELECT
        main_category,
        pledged_cents,
        row_number() OVER largest_first AS place,
        sum(pledged_cents) OVER largest_first AS so_far,
        count(*) OVER (PARTITION BY main_category) AS n,
        sum(pledged_cents) OVER (PARTITION BY main_category) AS total
    FROM banded_campaigns
    WHERE pledged_usd >= 0
    WINDOW largest_first AS (PARTITION BY main_category ORDER BY pledged_cents DESC ROWS UNBOUNDED PRECEDING)
)
GROUP BY main_category, n, total
