, named_sides AS (
    SELECT r.metric, r.area_code, 'top' AS side FROM ranked r WHERE r.rank_top <= 5
    UNION ALL SELECT r.metric, r.area_code, 'bottom' FROM ranked r WHERE r.rank_bottom <= 5
),
kept AS (
    SELECT * FROM named_sides
    WHERE metric <> 'employment' OR area_code IN (SELECT area_code FROM sm_area)
)
SELECT area_code,
       coalesce(list_sort(list(DISTINCT metric) FILTER (WHERE side = 'top')), []) AS top_metrics,
       coalesce(list_sort(list(DISTINCT metric) FILTER (WHERE side = 'bottom')), []) AS bottom_metrics
FROM kept GROUP BY area_code HAVING count(DISTINCT metric) >= 2
