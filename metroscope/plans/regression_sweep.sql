, scaled AS (
    SELECT metro_code, year, median_single_home AS price,
           median_single_home / 10000 AS h_label, total_population / 1000 AS p_feature,
           total_population / 10000 AS p_label,
           total_employment, median_hourly_income
    FROM panel
),
sliced AS (
    SELECT 'all' AS slice, * FROM scaled WHERE price > 0
    UNION ALL SELECT 'price_lt_150000', * FROM scaled WHERE price < 150000
    UNION ALL SELECT 'price_lt_200000', * FROM scaled WHERE price < 200000
    UNION ALL SELECT 'year_2016', * FROM scaled WHERE price > 0 AND year = 2016
    UNION ALL SELECT concat('area_', metro_code), * FROM scaled
    WHERE price > 0 AND metro_code IN (39900, 15980, 35620, 44700, 46700, 19100, 42660,
                                        37980, 41180, 14500, 27180, 33780, 19060, 48260, 45460)
),
pairs AS (
    SELECT slice, 'population' AS label, 'total_employment' AS feature, total_employment AS x, p_label AS y FROM sliced
    UNION ALL SELECT slice, 'population', 'median_hourly_income', median_hourly_income, p_label FROM sliced
    UNION ALL SELECT slice, 'housing', 'total_population', p_feature, h_label FROM sliced
    UNION ALL SELECT slice, 'housing', 'total_employment', total_employment, h_label FROM sliced
    UNION ALL SELECT slice, 'housing', 'median_hourly_income', median_hourly_income, h_label FROM sliced
),
m AS (
    SELECT label, feature, slice, count(*) AS n, avg(x) AS mx, avg(y) AS my,
           var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
           min(x) = max(x) AS xc, min(y) = max(y) AS yc
    FROM pairs GROUP BY 1, 2, 3
),
b AS (
    SELECT *, CASE WHEN xc OR yc THEN 0.0 ELSE cxy / (vx * (1.0 + 0.3 / sqrt(vy))) END AS coef FROM m
),
grid AS (
    SELECT l.label, l.feature, s.slice
    FROM (VALUES ('population', 'total_employment'), ('population', 'median_hourly_income'),
                 ('housing', 'total_population'), ('housing', 'total_employment'),
                 ('housing', 'median_hourly_income')) l(label, feature),
         (SELECT unnest(['all', 'price_lt_150000', 'price_lt_200000', 'year_2016',
                         'area_39900', 'area_15980', 'area_35620', 'area_44700', 'area_46700',
                         'area_19100', 'area_42660', 'area_37980', 'area_41180', 'area_14500',
                         'area_27180', 'area_33780', 'area_19060', 'area_48260', 'area_45460']) AS slice) s
)
SELECT g.label, g.feature, coalesce(b.n, 0) AS n, b.coef AS coefficient, b.my - b.coef * b.mx AS intercept,
       CASE WHEN b.yc THEN NULL ELSE 1.0 - (b.vy - 2.0 * b.coef * b.cxy + b.coef * b.coef * b.vx) / b.vy END AS r2,
       CASE WHEN b.n IS NULL THEN NULL WHEN b.yc THEN 0.0 ELSE sqrt(greatest(b.vy - 2.0 * b.coef * b.cxy + b.coef * b.coef * b.vx, 0.0)) END AS rmse,
       g.slice
FROM grid g LEFT JOIN b ON b.label = g.label AND b.feature = g.feature AND b.slice = g.slice
