SELECT 'housing' AS label, metro_code, year, median_single_home / 10000 AS median_single_home, total_employment,
       total_population / 1000 AS total_population, median_hourly_income
FROM panel
UNION ALL
SELECT 'population', metro_code, year, median_single_home / 1000, total_employment,
       total_population / 10000, median_hourly_income
FROM panel
