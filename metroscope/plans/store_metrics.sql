SELECT 'employment' AS metric, area_code, year, employment AS value FROM employment
UNION ALL SELECT 'home_value', area_code, year, home_value FROM home
UNION ALL SELECT 'population', area_code, year, population FROM population
UNION ALL SELECT 'median_pay', area_code, year, median_pay FROM median_pay
