SELECT CAST(trim(region_name) AS INTEGER) AS area_code, CAST(year(date) AS INTEGER) AS year,
       min(zri_all_homes) AS rent_index, min(zhvi_all_homes) AS value_index,
       CASE WHEN min(zhvi_all_homes) <> 0
            THEN CAST(min(zri_all_homes) AS DOUBLE) * 12.0 * 100.0 / CAST(min(zhvi_all_homes) AS DOUBLE) END AS rent_to_price_pct
FROM home_values
WHERE month(date) = 6 AND day(date) = 30 AND year(date) BETWEEN 2010 AND 2017
  AND regexp_full_match(trim(region_name), '[0-9]+') AND TRY_CAST(trim(region_name) AS INTEGER) IS NOT NULL
  AND zri_all_homes IS NOT NULL AND zhvi_all_homes IS NOT NULL
  AND trim(region_name) IN (SELECT cbsa_code FROM names)
GROUP BY 1, 2
