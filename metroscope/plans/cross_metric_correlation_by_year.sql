, pairs AS (
    SELECT year, 'median_hourly_income' AS measure_a, 'median_single_home' AS measure_b, median_hourly_income AS a, median_single_home AS b FROM panel
    UNION ALL SELECT year, 'median_hourly_income', 'total_employment', median_hourly_income, total_employment FROM panel
    UNION ALL SELECT year, 'median_hourly_income', 'total_population', median_hourly_income, total_population FROM panel
    UNION ALL SELECT year, 'median_single_home', 'total_employment', median_single_home, total_employment FROM panel
    UNION ALL SELECT year, 'median_single_home', 'total_population', median_single_home, total_population FROM panel
    UNION ALL SELECT year, 'total_employment', 'total_population', total_employment, total_population FROM panel
)
SELECT year, measure_a, measure_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(a) <> max(a) AND min(b) <> max(b)
            THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS corr
FROM pairs GROUP BY 1, 2, 3
