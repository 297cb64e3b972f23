SELECT id, update_id, crawled_at, arrived_at, goal, pledged
FROM campaign_updates
WHERE id IS NOT NULL AND state = 2 AND isfinite(goal) AND isfinite(pledged) AND pledged >= goal AND goal > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, update_id) = 1
