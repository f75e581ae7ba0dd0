SELECT area_code, list({'year': year, 'employment': employment} ORDER BY year) AS series
FROM employment GROUP BY area_code
