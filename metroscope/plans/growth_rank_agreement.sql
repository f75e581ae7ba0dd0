SELECT area_code, e AS employment_rank, h AS home_value_rank, p AS population_rank,
       CAST(greatest(e, h, p) - least(e, h, p) AS INTEGER) AS max_rank_gap
FROM (
    SELECT area_code,
           max(CASE WHEN metric = 'employment' THEN rank_top END) AS e,
           max(CASE WHEN metric = 'home_value' THEN rank_top END) AS h,
           max(CASE WHEN metric = 'population' THEN rank_top END) AS p
    FROM ranked GROUP BY 1)
WHERE e IS NOT NULL AND h IS NOT NULL AND p IS NOT NULL
