-- Common definitions of the study metrics over the raw tables.
WITH
obs_valid AS (
    SELECT trim(series_id) AS series_id, CAST(year AS INTEGER) AS year, trim(period) AS period,
           trim(value) AS value_text,
           CASE WHEN trim(value) = '-' THEN CAST(0 AS DECIMAL(18,4))
                ELSE TRY_CAST(trim(value) AS DECIMAL(18,4)) END AS value,
           trim(value) = '-' AS missing, footnote_codes
    FROM sm_observations
    WHERE trim(value) = '-' OR regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
obs_dedup AS (
    SELECT series_id, year, period, value_text, value, missing, footnote_codes
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, year, period
            ORDER BY value, value_text, missing, footnote_codes NULLS FIRST) AS rn
        FROM obs_valid)
    WHERE rn = 1
),
series AS (
    SELECT trim(series_id) AS series_id, area_code, supersector_code, industry_code,
           data_type_code, trim(seasonal) AS seasonal
    FROM sm_series
),
emp_series AS (
    SELECT area_code, min(series_id) AS series_id FROM series
    WHERE industry_code = 0 AND supersector_code = 0 AND data_type_code = 1 AND seasonal = 'S'
      AND area_code <> 0 AND area_code NOT IN (38660, 32420, 25020, 11640, 10380, 41980, 41900)
    GROUP BY area_code
),
emp_values AS (
    SELECT e.area_code, o.year, o.period, o.value, o.missing
    FROM obs_dedup o JOIN emp_series e ON o.series_id = e.series_id
    WHERE o.year BETWEEN 2010 AND 2017
),
employment AS (
    SELECT CAST(area_code AS INTEGER) AS area_code, year,
           CAST(sum(CAST(trunc(value * 1000) AS BIGINT)) // 12 AS BIGINT) AS employment
    FROM emp_values GROUP BY 1, 2
),
pay_series AS (
    SELECT series_id, area_code, supersector_code FROM series
    WHERE industry_code > 0 AND supersector_code > 0 AND data_type_code = 3 AND seasonal = 'U'
      AND area_code <> 0
),
pay_values AS (
    SELECT p.series_id, CAST(p.area_code AS INTEGER) AS area_code, p.supersector_code, o.year, o.value
    FROM obs_dedup o JOIN pay_series p ON o.series_id = p.series_id
    WHERE o.period = 'M13' AND o.year BETWEEN 2010 AND 2017
),
median_pay AS (
    SELECT area_code, year,
           CAST(trunc(quantile_cont(CAST(trunc(value) AS BIGINT), 0.5)) AS BIGINT) AS median_pay
    FROM pay_values GROUP BY 1, 2
),
names AS (
    SELECT trim(cbsa_code) AS cbsa_code, min(trim(cbsa_name)) AS cbsa_name, count(*) AS county_count
    FROM county_crosswalk WHERE cbsa_code IS NOT NULL AND cbsa_name IS NOT NULL
    GROUP BY 1
),
june_rows AS (
    SELECT CAST(trim(region_name) AS INTEGER) AS area_code, CAST(year(date) AS INTEGER) AS year,
           min(zhvi_single_family) AS home_value
    FROM home_values
    WHERE month(date) = 6 AND day(date) = 30 AND year(date) BETWEEN 2010 AND 2017
      AND regexp_full_match(trim(region_name), '[0-9]+') AND zhvi_single_family IS NOT NULL
      AND trim(region_name) IN (SELECT cbsa_code FROM names)
    GROUP BY 1, 2
),
home AS (
    SELECT * FROM june_rows
    WHERE area_code IN (SELECT area_code FROM june_rows GROUP BY 1 HAVING count(*) = 8)
),
pop_kept AS (
    SELECT * FROM pop_estimates
    WHERE contains(gc_display_label2, ' Metro Area') AND contains(gc_display_label, 'United States - ')
      AND gc_target_geo_id2 IS NOT NULL AND gc_display_label2 IS NOT NULL
      AND regexp_full_match(trim(gc_target_geo_id2), '[0-9]+')
      AND respop72010 IS NOT NULL AND respop72011 IS NOT NULL AND respop72012 IS NOT NULL
      AND respop72013 IS NOT NULL AND respop72014 IS NOT NULL AND respop72015 IS NOT NULL
      AND respop72016 IS NOT NULL AND respop72017 IS NOT NULL
),
population AS (
    SELECT CAST(trim(gc_target_geo_id2) AS INTEGER) AS area_code,
           replace(gc_display_label2, ' Metro Area', '') AS area_name,
           CAST(unnest([2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017]) AS INTEGER) AS year,
           CAST(unnest([respop72010, respop72011, respop72012, respop72013,
                        respop72014, respop72015, respop72016, respop72017]) AS BIGINT) AS population
    FROM pop_kept
),
panel AS (
    SELECT h.area_code AS metro_code, h.year,
           CAST(h.home_value AS DOUBLE) AS median_single_home,
           CAST(e.employment AS DOUBLE) AS total_employment,
           CAST(p.population AS DOUBLE) AS total_population,
           CAST(m.median_pay AS DOUBLE) AS median_hourly_income
    FROM home h
    JOIN employment e ON e.area_code = h.area_code AND e.year = h.year
    JOIN population p ON p.area_code = h.area_code AND p.year = h.year
    JOIN median_pay m ON m.area_code = h.area_code AND m.year = h.year
),
all_metrics AS (
    SELECT 'employment' AS metric, area_code, year, employment AS value FROM employment
    UNION ALL SELECT 'home_value', area_code, year, home_value FROM home
    UNION ALL SELECT 'population', area_code, year, population FROM population
),
totals AS (
    SELECT metric, area_code, min(year) AS first_year, max(year) AS last_year,
           CASE WHEN arg_min(value, year) <> 0 THEN
             (CAST(arg_max(value, year) AS DOUBLE) - CAST(arg_min(value, year) AS DOUBLE)) * 100.0
             / CAST(arg_min(value, year) AS DOUBLE) END AS total_growth_pct
    FROM all_metrics GROUP BY 1, 2
),
ranked AS (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY metric ORDER BY total_growth_pct DESC NULLS LAST, area_code) AS INTEGER) AS rank_top,
        CAST(row_number() OVER (PARTITION BY metric ORDER BY total_growth_pct ASC NULLS LAST, area_code) AS INTEGER) AS rank_bottom
    FROM totals
),
split AS (
    SELECT *, (CAST(concat('0x', substr(md5(concat('42:', metro_code, ':', year)), 1, 8)) AS BIGINT) % 100) < 90 AS is_train
    FROM panel
)
