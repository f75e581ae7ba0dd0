, s AS (
    SELECT area_code, 'e' AS src FROM employment
    UNION ALL SELECT area_code, 'h' FROM home
    UNION ALL SELECT area_code, 'p' FROM population
    UNION ALL SELECT area_code, 'm' FROM median_pay
    UNION ALL SELECT metro_code, 'x' FROM panel
)
SELECT area_code,
       CAST(count(*) FILTER (WHERE src = 'e') AS INTEGER) AS employment_years,
       CAST(count(*) FILTER (WHERE src = 'h') AS INTEGER) AS home_value_years,
       CAST(count(*) FILTER (WHERE src = 'p') AS INTEGER) AS population_years,
       CAST(count(*) FILTER (WHERE src = 'm') AS INTEGER) AS pay_years,
       CAST(count(*) FILTER (WHERE src = 'x') AS INTEGER) AS panel_years
FROM s GROUP BY 1
