SELECT date, trim(region_name) AS region_name,
       CASE WHEN regexp_full_match(trim(region_name), '[0-9]+') THEN TRY_CAST(trim(region_name) AS INTEGER) END AS area_code,
       zhvi_all_homes, zhvi_single_family, zhvi_condo, zri_all_homes
FROM home_values
