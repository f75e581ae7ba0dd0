, scaled AS (
    SELECT metro_code, year, median_single_home / 10000 AS h_label, total_population / 1000 AS p_feature,
           total_population / 10000 AS p_label, total_employment, median_hourly_income
    FROM panel WHERE median_single_home > 0
),
pairs AS (
    SELECT metro_code AS g, 'population' AS label, 'total_employment' AS feature, total_employment AS x, p_label AS y FROM scaled
    UNION ALL SELECT metro_code, 'population', 'median_hourly_income', median_hourly_income, p_label FROM scaled
    UNION ALL SELECT metro_code, 'housing', 'total_population', p_feature, h_label FROM scaled
    UNION ALL SELECT metro_code, 'housing', 'total_employment', total_employment, h_label FROM scaled
    UNION ALL SELECT metro_code, 'housing', 'median_hourly_income', median_hourly_income, h_label FROM scaled
),
m AS (
    SELECT label, feature, g, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
           covar_pop(x, y) AS cxy, min(x) = max(x) AS xc, min(y) = max(y) AS yc
    FROM pairs GROUP BY 1, 2, 3
),
b AS (SELECT *, CASE WHEN xc OR yc THEN 0.0 ELSE cxy / (vx * (1.0 + 0.3 / sqrt(vy))) END AS coef FROM m)
SELECT label, feature, n, coef AS coefficient, my - coef * mx AS intercept,
       CASE WHEN yc THEN NULL ELSE 1.0 - (vy - 2.0 * coef * cxy + coef * coef * vx) / vy END AS r2,
       CASE WHEN yc THEN 0.0 ELSE sqrt(greatest(vy - 2.0 * coef * cxy + coef * coef * vx, 0.0)) END AS rmse,
       g AS metro_code
FROM b
