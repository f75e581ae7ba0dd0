, industry AS (
    SELECT CAST(s.area_code AS INTEGER) AS area_code, o.year, CAST(s.industry_code AS INTEGER) AS industry_code,
           lpad(CAST(s.industry_code AS VARCHAR), 8, '0') AS code, max(o.jobs) AS jobs
    FROM (SELECT series_id, year, min(CAST(trunc(value * 1000) AS BIGINT)) AS jobs FROM obs_valid
          WHERE NOT missing AND period = 'M13' AND year BETWEEN 2010 AND 2017 GROUP BY 1, 2) o
    JOIN series s ON s.series_id = o.series_id
    WHERE s.data_type_code = 1 AND s.seasonal = 'U' AND s.area_code <> 0
      AND (s.supersector_code > 0 AND s.industry_code > 0 AND s.supersector_code NOT BETWEEN 5 AND 8 OR s.supersector_code = 0 AND s.industry_code = 0)
    GROUP BY 1, 2, 3, 4
), stems AS (
    SELECT *, CASE WHEN length(rtrim(code, '0')) < 2 THEN substr(code, 1, 2) ELSE rtrim(code, '0') END AS stem FROM industry
), around AS (
    SELECT c.area_code, c.year, c.industry_code, c.jobs, p.industry_code AS parent, p.jobs AS parent_jobs,
           CASE WHEN p.industry_code = 0 THEN 0 WHEN starts_with(c.code, p.stem) THEN length(p.stem) ELSE 1 END AS width
    FROM stems c JOIN stems p ON p.area_code = c.area_code AND p.year = c.year AND p.industry_code <> c.industry_code
    WHERE c.industry_code <> 0 AND (p.industry_code = 0 OR starts_with(c.code, p.stem)
        OR p.industry_code = 15000000 AND substr(c.code, 1, 2) IN ('10', '20')
        OR p.industry_code = 30000000 AND substr(c.code, 1, 2) IN ('31', '32')
        OR p.industry_code = 40000000 AND substr(c.code, 1, 2) IN ('41', '42', '43'))
    QUALIFY row_number() OVER (PARTITION BY c.area_code, c.year, c.industry_code ORDER BY width DESC) = 1
)
SELECT area_code, year, parent AS industry_code, parent_jobs AS jobs, count(*) AS parts, CAST(sum(jobs) AS BIGINT) AS parts_jobs,
       CASE WHEN parent_jobs <> 0 THEN CAST(parent_jobs - sum(jobs) AS DOUBLE) * 100 / parent_jobs END AS gap_pct
FROM around GROUP BY area_code, year, parent, parent_jobs
