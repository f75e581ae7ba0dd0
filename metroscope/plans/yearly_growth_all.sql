SELECT metric, area_code, year, value,
       CASE WHEN prev IS NULL THEN 0.0
            WHEN prev <> 0 THEN (CAST(value AS DOUBLE) - CAST(prev AS DOUBLE)) * 100.0 / CAST(prev AS DOUBLE)
       END AS yearly_growth_pct
FROM (SELECT *, lag(value) OVER (PARTITION BY metric, area_code ORDER BY year) AS prev FROM all_metrics)
