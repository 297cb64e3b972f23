-- uses: stg_campaigns
SELECT
    field, entity, spelling,
    count(*) AS campaigns,
    rank() OVER (PARTITION BY field, entity ORDER BY count(*) DESC) = 1 AS is_most_common
FROM (
    SELECT 'main_category', regexp_replace(main_category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), main_category
    FROM stg_campaigns
    UNION ALL
    SELECT 'country_name', country_code, country_name FROM stg_campaigns
) AS spellings (field, entity, spelling)
WHERE entity IS NOT NULL
GROUP BY field, entity, spelling
QUALIFY count(*) OVER (PARTITION BY field, entity) > 1
