SELECT trim(cbsa_code) AS cbsa_code, list_sort(list(DISTINCT trim(cbsa_name))) AS names, count(*) AS county_count
FROM county_crosswalk WHERE cbsa_code IS NOT NULL AND cbsa_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT trim(cbsa_name)) >= 2
