WITH declared AS (
    SELECT column_name, column_type FROM (DESCRIBE raw_campaigns)
), cells AS (
    SELECT
        column_name,
        if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS cell,
        if(column_type IN ('BIGINT', 'DOUBLE'), try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_type = 'VARCHAR', length(cell), NULL) AS characters
    FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_campaigns) UNPIVOT (cell FOR column_name IN (COLUMNS(*))))
    JOIN declared USING (column_name)
    WHERE column_type != 'DOUBLE' OR cell NOT IN ('nan', '-nan')
)
SELECT
    column_name,
    (SELECT count(*) FROM raw_campaigns) AS row_count,
    (SELECT count(*) FROM raw_campaigns) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    max(characters) AS max_length
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY column_name
