, labelled AS (
    SELECT 'employment' AS source, CAST(area_code AS INTEGER) AS area_code, concat(trim(area_name), '(', area_code, ')') AS label
    FROM sm_area
    UNION ALL
    SELECT 'housing', CAST(cbsa_code AS INTEGER), concat(min(cbsa_name), '(', CAST(cbsa_code AS INTEGER), ')')
    FROM names WHERE regexp_full_match(cbsa_code, '[0-9]+') GROUP BY CAST(cbsa_code AS INTEGER), cbsa_code
    UNION ALL
    SELECT 'population', area_code, concat(min(area_name), '(', area_code, ')') FROM population GROUP BY area_code
)
SELECT source, area_code, label,
       coalesce(TRY_CAST(regexp_extract(label, '\(([0-9]+)\)[^()]*$', 1) AS INTEGER), -1) AS code_from_label
FROM labelled
