, long AS (
    UNPIVOT (SELECT metro_code, year, total_employment AS employment, median_single_home AS home_value,
                    median_hourly_income AS median_pay, total_population AS population FROM panel)
    ON employment, home_value, median_pay, population INTO NAME measure VALUE v
), growth AS (
    SELECT a.metro_code, a.year, a.measure, (a.v - b.v) * 100 / b.v AS g
    FROM long a JOIN long b ON b.metro_code = a.metro_code AND b.measure = a.measure AND b.year = a.year - 1 WHERE b.v <> 0
), measures AS (SELECT unnest(['employment', 'home_value', 'median_pay', 'population']) AS measure),
lags AS (SELECT CAST(unnest([0, 1, 2, 3]) AS INTEGER) AS lag_years),
pairs AS (
    SELECT a.measure AS leader, b.measure AS follower, b.year - a.year AS lag_years, a.g AS x, b.g AS y
    FROM growth a JOIN growth b ON b.metro_code = a.metro_code
), grid AS (
    SELECT a.measure AS leader, b.measure AS follower, lag_years FROM measures a, measures b, lags WHERE a.measure <> b.measure
)
SELECT g.leader, g.follower, g.lag_years, count(p.x) AS n,
       CASE WHEN count(p.x) >= 2 AND min(x) <> max(x) AND min(y) <> max(y) THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS corr
FROM grid g LEFT JOIN pairs p ON p.leader = g.leader AND p.follower = g.follower AND p.lag_years = g.lag_years GROUP BY 1, 2, 3
