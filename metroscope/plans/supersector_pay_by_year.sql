, s AS (
    SELECT CAST(supersector_code AS INTEGER) AS supersector_code, year, count(*) AS series_count,
           CAST(trunc(quantile_cont(CAST(trunc(value) AS BIGINT), 0.5)) AS BIGINT) AS median_pay
    FROM pay_values GROUP BY 1, 2
)
SELECT supersector_code, year, series_count, median_pay,
       CASE WHEN prev IS NULL THEN 0.0
            WHEN prev <> 0 THEN (CAST(median_pay AS DOUBLE) - prev) * 100.0 / prev END AS yearly_growth_pct
FROM (SELECT *, CAST(lag(median_pay) OVER (PARTITION BY supersector_code ORDER BY year) AS DOUBLE) AS prev FROM s)
