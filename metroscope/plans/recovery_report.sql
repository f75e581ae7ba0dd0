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
, highest AS (
    SELECT measure, area_code, max(value) AS peak_value FROM monthly WHERE month <= DATE '2008-12-01' GROUP BY 1, 2
), peak AS (
    SELECT h.*, max(m.month) AS peak_month
    FROM highest h JOIN monthly m ON m.measure = h.measure AND m.area_code = h.area_code AND m.value = h.peak_value
    WHERE m.month <= DATE '2008-12-01' GROUP BY ALL
), recovery AS (
    SELECT p.*, min(m.month) AS recovered_month
    FROM peak p LEFT JOIN monthly m ON m.measure = p.measure AND m.area_code = p.area_code AND m.month > p.peak_month AND m.value >= p.peak_value
    GROUP BY ALL
), fall AS (
    SELECT r.*, min(m.value) AS trough_value, arg_min(m.month, (m.value, m.month)) AS trough_month
    FROM recovery r LEFT JOIN monthly m ON m.measure = r.measure AND m.area_code = r.area_code
        AND m.month > r.peak_month AND m.month < coalesce(r.recovered_month, DATE '9999-01-01')
    GROUP BY ALL
)
SELECT measure, area_code, peak_month, peak_value, trough_month, trough_value,
       CASE WHEN peak_value = 0 THEN NULL WHEN trough_value IS NULL THEN 0.0
            ELSE CAST(peak_value - trough_value AS DOUBLE) * 100 / peak_value END AS fall_pct,
       recovered_month, CAST(datediff('month', peak_month, recovered_month) AS INTEGER) AS months_to_recover
FROM fall
