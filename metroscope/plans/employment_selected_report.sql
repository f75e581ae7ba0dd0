, picks AS (SELECT DISTINCT CAST(trim(line) AS INTEGER) AS area_code FROM area_picks
            WHERE regexp_full_match(trim(line), '[0-9]+')),
g AS (
    SELECT area_code, year, employment,
           lag(employment) OVER (PARTITION BY area_code ORDER BY year) AS prev,
           first_value(employment) OVER (PARTITION BY area_code ORDER BY year) AS base
    FROM employment
)
SELECT g.area_code, concat(trim(a.area_name), '(', g.area_code, ')') AS label, g.year, g.employment,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(employment AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct,
       CASE WHEN base <> 0 THEN (CAST(employment AS DOUBLE) - base) * 100.0 / base END AS cumulative_growth_pct
FROM g JOIN picks USING (area_code) JOIN sm_area a ON a.area_code = g.area_code
