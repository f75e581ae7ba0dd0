, picks AS (SELECT DISTINCT CAST(trim(line) AS INTEGER) AS area_code FROM area_picks
            WHERE regexp_full_match(trim(line), '[0-9]+')),
g AS (
    SELECT area_code, area_name, year, population,
           lag(population) OVER (PARTITION BY area_code ORDER BY year) AS prev
    FROM population
)
SELECT g.area_code, concat(g.area_name, '(', g.area_code, ')') AS label, g.year, g.population,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(population AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct,
       t.total_growth_pct
FROM g JOIN picks USING (area_code) JOIN totals t ON t.metric = 'population' AND t.area_code = g.area_code
