, sides AS (
    SELECT 'top' AS side, rank_top AS rank, area_code FROM ranked WHERE metric = 'home_value' AND rank_top <= 5
    UNION ALL
    SELECT 'bottom', rank_bottom, area_code FROM ranked WHERE metric = 'home_value' AND rank_bottom <= 5
),
int_names AS (
    SELECT CAST(cbsa_code AS INTEGER) AS area_code, min(cbsa_name) AS name FROM names
    WHERE regexp_full_match(cbsa_code, '[0-9]+') GROUP BY 1
),
g AS (
    SELECT area_code, year, home_value, lag(home_value) OVER (PARTITION BY area_code ORDER BY year) AS prev
    FROM home
)
SELECT s.side, s.rank, s.area_code, concat(n.name, '(', s.area_code, ')') AS label, g.year, g.home_value,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev <> 0 THEN (CAST(home_value AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct
FROM sides s JOIN int_names n ON n.area_code = s.area_code JOIN g ON g.area_code = s.area_code
