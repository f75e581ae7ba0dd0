, sides AS (
    SELECT 'top' AS side, rank_top AS rank, area_code, total_growth_pct FROM ranked
    WHERE metric = 'home_value' AND rank_top <= 5
    UNION ALL
    SELECT 'bottom', rank_bottom, area_code, total_growth_pct FROM ranked
    WHERE metric = 'home_value' AND rank_bottom <= 5
),
int_names AS (
    SELECT CAST(cbsa_code AS INTEGER) AS area_code, min(cbsa_name) AS name FROM names
    WHERE regexp_full_match(cbsa_code, '[0-9]+') GROUP BY 1
)
SELECT s.side, s.rank, s.area_code, concat(n.name, '(', s.area_code, ')') AS label, s.total_growth_pct
FROM sides s JOIN int_names n ON n.area_code = s.area_code
