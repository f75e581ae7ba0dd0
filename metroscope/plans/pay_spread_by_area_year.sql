, c AS (SELECT area_code, year, CAST(trunc(value * 100) AS BIGINT) AS v FROM pay_values)
SELECT area_code, year, count(*) AS n, min(v) / 100.0 AS min_pay,
       quantile_cont(v, 0.25) / 100.0 AS p25, quantile_cont(v, 0.5) / 100.0 AS p50,
       quantile_cont(v, 0.75) / 100.0 AS p75, max(v) / 100.0 AS max_pay
FROM c GROUP BY 1, 2
