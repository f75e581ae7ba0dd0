, sides AS (
    SELECT 'top' AS side, area_code FROM ranked WHERE metric = 'employment' AND rank_top <= 5
    UNION ALL
    SELECT 'bottom', area_code FROM ranked WHERE metric = 'employment' AND rank_bottom <= 5
),
g AS (
    SELECT area_code, year, employment,
           lag(employment) OVER (PARTITION BY area_code ORDER BY year) AS prev,
           first_value(employment) OVER (PARTITION BY area_code ORDER BY year) AS base
    FROM employment
),
rows AS (
    SELECT s.side, g.year, concat(trim(a.area_name), '(', s.area_code, ')') AS label,
           CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(employment AS DOUBLE) - prev) * 100.0 / prev END AS yg,
           CASE WHEN base <> 0 THEN (CAST(employment AS DOUBLE) - base) * 100.0 / base END AS cg
    FROM sides s JOIN sm_area a ON a.area_code = s.area_code JOIN g ON g.area_code = s.area_code
)
SELECT side, year,
       list({'label': label, 'yearly_growth_pct': yg, 'cumulative_growth_pct': cg} ORDER BY label, yg, cg) AS areas
FROM rows GROUP BY side, year
