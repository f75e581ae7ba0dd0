SELECT area_code, year, employment,
       CASE WHEN base <> 0 THEN (CAST(employment AS DOUBLE) - CAST(base AS DOUBLE)) * 100.0 / CAST(base AS DOUBLE)
       END AS cumulative_growth_pct
FROM (SELECT *, first_value(employment) OVER (PARTITION BY area_code ORDER BY year) AS base FROM employment)
