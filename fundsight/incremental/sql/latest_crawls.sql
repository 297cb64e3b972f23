-- uses: crawled_rows
SELECT * FROM crawled_rows
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, update_id DESC) = 1
