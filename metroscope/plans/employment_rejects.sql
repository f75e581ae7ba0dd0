SELECT o.series_id, o.year, o.period, o.value, o.footnote_codes
FROM sm_observations o
WHERE o.year BETWEEN 2010 AND 2017
  AND trim(o.series_id) IN (SELECT series_id FROM emp_series)
  AND NOT (trim(o.value) = '-'
           OR (regexp_full_match(trim(o.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
               AND TRY_CAST(trim(o.value) AS DECIMAL(18,4)) IS NOT NULL))
