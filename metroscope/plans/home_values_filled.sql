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
, homes AS (
    SELECT area_code, month, value FROM monthly WHERE measure = 'home_value'
), calendar AS (
    SELECT area_code, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM homes GROUP BY area_code
), around AS (
    SELECT c.area_code, c.month, max(a.month) AS earlier, min(b.month) AS later
    FROM calendar c JOIN homes a ON a.area_code = c.area_code AND a.month <= c.month
    JOIN homes b ON b.area_code = c.area_code AND b.month >= c.month GROUP BY 1, 2
)
SELECT r.area_code, r.month,
       CASE WHEN earlier = later THEN CAST(a.value AS DOUBLE)
            ELSE a.value + CAST(b.value - a.value AS DOUBLE) * datediff('month', earlier, r.month) / datediff('month', earlier, later) END AS home_value,
       earlier <> later AS is_filled
FROM around r JOIN homes a ON a.area_code = r.area_code AND a.month = earlier JOIN homes b ON b.area_code = r.area_code AND b.month = later
