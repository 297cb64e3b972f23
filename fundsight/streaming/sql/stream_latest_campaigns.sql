-- uses: latest_crawls
SELECT id, update_id, crawled_at, first_crawled_at, category, country, state, goal, pledged, backers_count, staff_pick
FROM latest_crawls
JOIN (SELECT id, min(crawled_at) AS first_crawled_at FROM campaign_updates GROUP BY id) USING (id)
