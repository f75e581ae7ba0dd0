, sides AS (
    SELECT 'top' AS side, rank_top AS rank, area_code, total_growth_pct FROM ranked
    WHERE metric = 'employment' AND rank_top <= 5
    UNION ALL
    SELECT 'bottom', rank_bottom, area_code, total_growth_pct FROM ranked
    WHERE metric = 'employment' AND rank_bottom <= 5
)
SELECT s.side, s.rank, s.area_code, concat(trim(a.area_name), '(', s.area_code, ')') AS label, s.total_growth_pct
FROM sides s JOIN sm_area a ON a.area_code = s.area_code
