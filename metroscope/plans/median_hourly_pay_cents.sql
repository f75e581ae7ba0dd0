SELECT area_code, year,
       quantile_cont(CAST(trunc(value * 100) AS BIGINT), 0.5) / 100.0 AS median_pay,
       count(*) AS series_count
FROM pay_values GROUP BY 1, 2
