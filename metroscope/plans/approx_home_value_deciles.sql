, r AS (
    SELECT year, home_value,
           row_number() OVER (PARTITION BY year ORDER BY home_value, area_code) AS rn,
           count(*) OVER (PARTITION BY year) AS n
    FROM home
),
d AS (SELECT unnest(range(1, 10)) AS decile)
SELECT r.year, CAST(d.decile AS INTEGER) AS decile, r.n, r.home_value AS value
FROM r JOIN d ON r.rn = greatest(1, CAST(round(d.decile * r.n / 10.0) AS BIGINT))
