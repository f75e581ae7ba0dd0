SELECT trim(series_id) AS series_id, count(*) AS rows, CAST(min(year) AS INTEGER) AS first_year,
       CAST(max(year) AS INTEGER) AS last_year
FROM sm_observations
WHERE trim(series_id) NOT IN (SELECT series_id FROM series)
GROUP BY 1
