, regions AS (SELECT DISTINCT trim(region_name) AS region_name FROM home_values)
SELECT region_name,
       CASE WHEN NOT regexp_full_match(region_name, '[0-9]+') OR TRY_CAST(region_name AS INTEGER) IS NULL THEN 'not_a_code'
            WHEN region_name NOT IN (SELECT cbsa_code FROM names) THEN 'no_name'
            ELSE 'incomplete' END AS reason
FROM regions
WHERE NOT (regexp_full_match(region_name, '[0-9]+')
           AND region_name IN (SELECT cbsa_code FROM names)
           AND TRY_CAST(region_name AS INTEGER) IN (SELECT area_code FROM home))
