, t AS (
    SELECT metro_code, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
           CASE WHEN arg_min(total_employment, year) <> 0 THEN
               (arg_max(total_employment, year) - arg_min(total_employment, year)) * 100.0 / arg_min(total_employment, year) END AS employment_growth_pct,
           CASE WHEN arg_min(total_population, year) <> 0 THEN
               (arg_max(total_population, year) - arg_min(total_population, year)) * 100.0 / arg_min(total_population, year) END AS population_growth_pct
    FROM panel GROUP BY 1
)
SELECT metro_code, first_year, last_year, employment_growth_pct, population_growth_pct,
       employment_growth_pct - population_growth_pct AS gap_pct
FROM t
