, unadjusted AS (
    SELECT DISTINCT series_id FROM series WHERE data_type_code = 1 AND seasonal = 'U'
), months AS (
    SELECT series_id, make_date(year, CAST(substr(period, 2, 2) AS INTEGER), 1) AS month, min(CAST(trunc(value * 1000) AS BIGINT)) AS jobs
    FROM obs_valid WHERE NOT missing AND regexp_full_match(period, 'M(0[1-9]|1[0-2])') GROUP BY 1, 2
), own AS (
    SELECT m.* FROM months m JOIN unadjusted u ON u.series_id = m.series_id
), trends AS (
    SELECT c.series_id, c.month, c.jobs,
           sum(n.jobs * CASE WHEN abs(datediff('month', c.month, n.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
    FROM own c JOIN own n ON n.series_id = c.series_id AND n.month BETWEEN c.month - INTERVAL 6 MONTH AND c.month + INTERVAL 6 MONTH
    GROUP BY 1, 2, 3 HAVING count(*) = 13
), seasons AS (
    SELECT series_id, month(month) AS season, avg(jobs / trend) AS mean FROM trends WHERE trend > 0 GROUP BY 1, 2
), factors AS (
    SELECT series_id, season, mean / avg(mean) OVER (PARTITION BY series_id) AS factor FROM seasons
    QUALIFY count(*) OVER (PARTITION BY series_id) = 12 AND min(mean) OVER (PARTITION BY series_id) > 0
)
SELECT o.series_id, o.month, o.jobs, o.jobs / f.factor AS adjusted_jobs, p.jobs AS published_jobs
FROM own o LEFT JOIN factors f ON f.series_id = o.series_id AND f.season = month(o.month)
LEFT JOIN months p ON p.series_id = concat(substr(o.series_id, 1, 2), 'S', substr(o.series_id, 4)) AND p.month = o.month
