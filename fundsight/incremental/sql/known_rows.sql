-- The whole raw table as it was known on each of four days.
-- uses: crawled_rows
WITH days AS (
    SELECT unnest(['2023-01-01', '2023-02-01', '2023-03-01', '2023-04-01'])::DATE AS known_on
), crawled AS (
    SELECT * EXCLUDE (update_id, crawled_at, arrived_at)
    FROM days JOIN crawled_rows ON epoch_us(arrived_at) < epoch_us(known_on)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY known_on, id ORDER BY crawled_at DESC, update_id DESC) = 1
)
SELECT * FROM crawled
UNION ALL
SELECT * FROM (SELECT * FROM days, raw_campaigns) ANTI JOIN crawled USING (known_on, id)
