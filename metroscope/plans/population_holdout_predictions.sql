, m AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           var_pop(x1) AS c11, var_pop(x2) AS c22, covar_pop(x1, x2) AS c12,
           covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, var_pop(y) AS vy
    FROM (SELECT total_population / 10000 AS y, total_employment AS x1, median_hourly_income AS x2
          FROM split WHERE is_train)
),
k AS (SELECT *, c11 * (1 + 0.3 / sqrt(vy)) AS a11, c22 * (1 + 0.3 / sqrt(vy)) AS a22 FROM m),
b AS (
    SELECT *, (a22 * c1y - c12 * c2y) / (a11 * a22 - c12 * c12) AS b1,
              (a11 * c2y - c12 * c1y) / (a11 * a22 - c12 * c12) AS b2
    FROM k
)
SELECT s.metro_code, s.year, s.total_population / 10000 AS actual,
       (b.my - b.b1 * b.m1 - b.b2 * b.m2) + b.b1 * s.total_employment + b.b2 * s.median_hourly_income AS predicted
FROM split s, b WHERE NOT s.is_train
