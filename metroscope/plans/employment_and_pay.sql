SELECT coalesce(e.area_code, m.area_code) AS area_code, coalesce(e.year, m.year) AS year,
       e.employment, m.median_pay
FROM employment e FULL OUTER JOIN median_pay m ON e.area_code = m.area_code AND e.year = m.year
