, k AS (
    SELECT trim(series_id) AS s, year, trim(period) AS p, count(*) AS n,
           sum(CASE WHEN trim(value) = '-'
                      OR (regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                          AND TRY_CAST(trim(value) AS DECIMAL(18,4)) IS NOT NULL)
                    THEN 1 ELSE 0 END) AS valid
    FROM sm_observations GROUP BY 1, 2, 3
)
SELECT 'read' AS measure, CAST(sum(n) AS BIGINT) AS rows FROM k
UNION ALL SELECT 'quarantined', CAST(sum(n - valid) AS BIGINT) FROM k
UNION ALL SELECT 'valid', CAST(sum(valid) AS BIGINT) FROM k
UNION ALL SELECT 'kept', CAST(sum(CASE WHEN valid > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM k
UNION ALL SELECT 'merged', CAST(sum(valid) - sum(CASE WHEN valid > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM k
