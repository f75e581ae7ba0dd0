-- Monthly values of home prices and jobs.
, monthly AS (
    SELECT 'employment' AS measure, CAST(e.area_code AS INTEGER) AS area_code,
           make_date(o.year, CAST(substr(o.period, 2, 2) AS INTEGER), 1) AS month,
           min(CAST(trunc(o.value * 1000) AS BIGINT)) AS value
    FROM obs_valid o JOIN emp_series e ON o.series_id = e.series_id
    WHERE NOT o.missing AND regexp_full_match(o.period, 'M(0[1-9]|1[0-2])') GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'home_value', CAST(trim(region_name) AS INTEGER), CAST(date_trunc('month', date) AS DATE), min(zhvi_single_family)
    FROM home_values
    WHERE date = last_day(date) AND regexp_full_match(trim(region_name), '[0-9]+') AND zhvi_single_family IS NOT NULL GROUP BY 1, 2, 3
)
, points AS (
    SELECT measure, area_code, month, year(month) * 12 + month(month) - 24144 AS x, ln(value) AS y FROM monthly WHERE value > 0
), whole AS (
    SELECT measure, area_code, count(*) AS months, regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x) AS single FROM points GROUP BY 1, 2
), halves AS (
    SELECT b.measure, b.area_code, b.month AS break_month, p.month >= b.month AS later, regr_slope(p.y, p.x) AS slope, count(*) AS n,
           greatest(regr_syy(p.y, p.x) - regr_sxy(p.y, p.x) ^ 2 / regr_sxx(p.y, p.x), 0) AS error
    FROM points b JOIN points p ON p.measure = b.measure AND p.area_code = b.area_code GROUP BY 1, 2, 3, 4
), fits AS (
    SELECT o.measure, o.area_code, o.break_month, o.slope AS before, n.slope AS after, o.error + n.error AS error
    FROM halves o JOIN halves n ON n.measure = o.measure AND n.area_code = o.area_code AND n.break_month = o.break_month
    WHERE NOT o.later AND n.later AND o.n >= 24 AND n.n >= 24
), best AS (
    SELECT f.* FROM fits f JOIN (SELECT measure, area_code, min(error) AS lowest FROM fits GROUP BY 1, 2) l
        ON l.measure = f.measure AND l.area_code = f.area_code AND f.error <= l.lowest + 1e-9
    QUALIFY row_number() OVER (PARTITION BY f.measure, f.area_code ORDER BY f.break_month) = 1
)
SELECT s.measure, s.area_code, s.months, b.break_month, (exp(12 * b.before) - 1) * 100 AS growth_before_pct,
       (exp(12 * b.after) - 1) * 100 AS growth_after_pct, (s.single - b.error) * 100 / s.single AS error_cut_pct
FROM whole s LEFT JOIN best b ON b.measure = s.measure AND b.area_code = s.area_code AND s.single >= 1e-9
