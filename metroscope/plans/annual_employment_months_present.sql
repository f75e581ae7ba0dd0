SELECT CAST(area_code AS INTEGER) AS area_code, year,
       CAST(sum(CAST(trunc(value * 1000) AS BIGINT)) // count(*) AS BIGINT) AS employment,
       CAST(count(*) AS INTEGER) AS months
FROM (SELECT e.area_code, o.year, o.period, min(o.value) AS value
      FROM obs_valid o JOIN emp_series e ON o.series_id = e.series_id
      WHERE NOT o.missing AND o.year BETWEEN 2010 AND 2017
        AND o.period IN ('M01','M02','M03','M04','M05','M06','M07','M08','M09','M10','M11','M12')
      GROUP BY 1, 2, 3)
GROUP BY 1, 2
