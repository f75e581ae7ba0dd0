, sides AS (
    SELECT 'top' AS side, rank_top AS rank, area_code FROM ranked WHERE metric = 'population' AND rank_top <= 5
    UNION ALL
    SELECT 'bottom', rank_bottom, area_code FROM ranked WHERE metric = 'population' AND rank_bottom <= 5
),
g AS (
    SELECT area_code, area_name, year, population,
           lag(population) OVER (PARTITION BY area_code ORDER BY year) AS prev
    FROM population
)
SELECT s.side, s.rank, s.area_code, concat(g.area_name, '(', s.area_code, ')') AS label, g.year, g.population,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(population AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct
FROM sides s JOIN g ON g.area_code = s.area_code
