-- uses: latest_crawls
SELECT *, NULL::BIGINT AS last_update_id FROM raw_campaigns ANTI JOIN latest_crawls USING (id)
UNION ALL
SELECT * EXCLUDE (update_id, crawled_at, arrived_at), update_id FROM latest_crawls
