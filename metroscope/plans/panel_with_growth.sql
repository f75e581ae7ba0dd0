, lagged AS (
    SELECT *,
           lag(median_single_home) OVER w AS p_home, lag(total_employment) OVER w AS p_emp,
           lag(total_population) OVER w AS p_pop, lag(median_hourly_income) OVER w AS p_pay,
           row_number() OVER w AS rn
    FROM panel WINDOW w AS (PARTITION BY metro_code ORDER BY year)
)
SELECT metro_code, year, median_single_home, total_employment, total_population, median_hourly_income,
       CASE WHEN rn = 1 THEN 0.0 WHEN p_home <> 0 THEN (median_single_home - p_home) * 100.0 / p_home END AS home_growth_pct,
       CASE WHEN rn = 1 THEN 0.0 WHEN p_emp <> 0 THEN (total_employment - p_emp) * 100.0 / p_emp END AS employment_growth_pct,
       CASE WHEN rn = 1 THEN 0.0 WHEN p_pop <> 0 THEN (total_population - p_pop) * 100.0 / p_pop END AS population_growth_pct,
       CASE WHEN rn = 1 THEN 0.0 WHEN p_pay <> 0 THEN (median_hourly_income - p_pay) * 100.0 / p_pay END AS pay_growth_pct
FROM lagged
