, sides AS (
    SELECT 'top' AS side, rank_top AS rank, area_code FROM ranked WHERE metric = 'employment' AND rank_top <= 5
    UNION ALL
    SELECT 'bottom', rank_bottom, area_code FROM ranked WHERE metric = 'employment' AND rank_bottom <= 5
),
g AS (
    SELECT area_code, year, employment,
           lag(employment) OVER (PARTITION BY area_code ORDER BY year) AS prev,
           first_value(employment) OVER (PARTITION BY area_code ORDER BY year) AS base
    FROM employment
)
SELECT s.side, s.rank, s.area_code, concat(trim(a.area_name), '(', s.area_code, ')') AS label, g.year, g.employment,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(employment AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct,
       CASE WHEN base <> 0 THEN (CAST(employment AS DOUBLE) - base) * 100.0 / base END AS cumulative_growth_pct
FROM sides s JOIN sm_area a ON a.area_code = s.area_code JOIN g ON g.area_code = s.area_code
