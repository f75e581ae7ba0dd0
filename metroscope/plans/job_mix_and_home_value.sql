, industry AS (
    SELECT s.area_code, o.year, s.supersector_code, max(o.jobs) AS jobs
    FROM (SELECT series_id, year, min(CAST(trunc(value * 1000) AS BIGINT)) AS jobs FROM obs_valid
          WHERE NOT missing AND period = 'M13' AND year BETWEEN 2010 AND 2017 GROUP BY 1, 2) o
    JOIN series s ON s.series_id = o.series_id
    WHERE s.data_type_code = 1 AND s.seasonal = 'U' AND s.area_code <> 0 AND s.supersector_code > 0 AND s.industry_code > 0 GROUP BY 1, 2, 3
), shares AS (
    SELECT i.supersector_code, i.year, i.jobs * 100.0 / e.employment AS share, h.home_value
    FROM industry i JOIN employment e ON e.area_code = i.area_code AND e.year = i.year AND e.employment <> 0
    JOIN home h ON h.area_code = i.area_code AND h.year = i.year
)
SELECT supersector_code, year, count(*) AS n, avg(share) AS mean_share_pct,
       CASE WHEN count(*) >= 2 AND min(share) <> max(share) AND min(home_value) <> max(home_value)
            THEN covar_pop(share, home_value) / (stddev_pop(share) * stddev_pop(home_value)) END AS corr
FROM shares GROUP BY 1, 2
