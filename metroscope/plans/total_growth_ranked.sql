SELECT metric, area_code, CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year,
       total_growth_pct, rank_top, rank_bottom
FROM ranked
