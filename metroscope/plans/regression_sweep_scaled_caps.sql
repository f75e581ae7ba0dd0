, scaled AS (
    SELECT median_single_home / 10000 AS h_price, median_single_home / 1000 AS p_price,
           median_single_home / 10000 AS h_label, total_population / 1000 AS p_feature,
           total_population / 10000 AS p_label, total_employment, median_hourly_income
    FROM panel
),
caps AS (SELECT unnest([150000, 200000]) AS cap),
pairs AS (
    SELECT concat('scaled_lt_', cap) AS slice, 'population' AS label, 'total_employment' AS feature, total_employment AS x, p_label AS y FROM scaled, caps WHERE p_price < cap
    UNION ALL SELECT concat('scaled_lt_', cap), 'population', 'median_hourly_income', median_hourly_income, p_label FROM scaled, caps WHERE p_price < cap
    UNION ALL SELECT concat('scaled_lt_', cap), 'housing', 'total_population', p_feature, h_label FROM scaled, caps WHERE h_price < cap
    UNION ALL SELECT concat('scaled_lt_', cap), 'housing', 'total_employment', total_employment, h_label FROM scaled, caps WHERE h_price < cap
    UNION ALL SELECT concat('scaled_lt_', cap), 'housing', 'median_hourly_income', median_hourly_income, h_label FROM scaled, caps WHERE h_price < cap
),
m AS (
    SELECT label, feature, slice, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
           covar_pop(x, y) AS cxy, min(x) = max(x) AS xc, min(y) = max(y) AS yc
    FROM pairs GROUP BY 1, 2, 3
),
b AS (SELECT *, CASE WHEN xc OR yc THEN 0.0 ELSE cxy / (vx * (1.0 + 0.3 / sqrt(vy))) END AS coef FROM m),
grid AS (
    SELECT l.label, l.feature, concat('scaled_lt_', c.cap) AS slice
    FROM (VALUES ('population', 'total_employment'), ('population', 'median_hourly_income'),
                 ('housing', 'total_population'), ('housing', 'total_employment'),
                 ('housing', 'median_hourly_income')) l(label, feature), caps c
)
SELECT g.label, g.feature, coalesce(b.n, 0) AS n, b.coef AS coefficient, b.my - b.coef * b.mx AS intercept,
       CASE WHEN b.yc THEN NULL ELSE 1.0 - (b.vy - 2.0 * b.coef * b.cxy + b.coef * b.coef * b.vx) / b.vy END AS r2,
       CASE WHEN b.n IS NULL THEN NULL WHEN b.yc THEN 0.0 ELSE sqrt(greatest(b.vy - 2.0 * b.coef * b.cxy + b.coef * b.coef * b.vx, 0.0)) END AS rmse,
       g.slice
FROM grid g LEFT JOIN b ON b.label = g.label AND b.feature = g.feature AND b.slice = g.slice
