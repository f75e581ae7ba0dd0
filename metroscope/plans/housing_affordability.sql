, r AS (
    SELECT metro_code, year,
           CASE WHEN median_hourly_income * 2080.0 <> 0 THEN median_single_home / (median_hourly_income * 2080.0) END AS price_to_pay
    FROM panel
)
SELECT metro_code, year, price_to_pay,
       CASE WHEN nth = 1 THEN 0.0 WHEN prev <> 0 THEN (price_to_pay - prev) * 100.0 / prev END AS yearly_change_pct
FROM (SELECT *, lag(price_to_pay) OVER (PARTITION BY metro_code ORDER BY year) AS prev, row_number() OVER (PARTITION BY metro_code ORDER BY year) AS nth FROM r)
