SELECT metro_code, year, r AS jobs_per_resident, r - lag(r) OVER (PARTITION BY metro_code ORDER BY year) AS change
FROM (SELECT metro_code, year, CASE WHEN total_population <> 0 THEN total_employment / total_population END AS r FROM panel)
