, picks AS (SELECT DISTINCT CAST(trim(line) AS INTEGER) AS area_code FROM area_picks
            WHERE regexp_full_match(trim(line), '[0-9]+')),
int_names AS (
    SELECT CAST(cbsa_code AS INTEGER) AS area_code, min(cbsa_name) AS name FROM names
    WHERE regexp_full_match(cbsa_code, '[0-9]+') GROUP BY 1
),
g AS (
    SELECT area_code, year, home_value, lag(home_value) OVER (PARTITION BY area_code ORDER BY year) AS prev
    FROM home
)
SELECT g.area_code, concat(n.name, '(', g.area_code, ')') AS label, g.year, g.home_value,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(home_value AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct,
       t.total_growth_pct
FROM g JOIN picks USING (area_code) JOIN int_names n ON n.area_code = g.area_code
JOIN totals t ON t.metric = 'home_value' AND t.area_code = g.area_code
