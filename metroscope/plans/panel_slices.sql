SELECT 'all' AS slice, metro_code, year FROM panel WHERE median_single_home > 0
UNION ALL SELECT 'price_lt_150000', metro_code, year FROM panel WHERE median_single_home < 150000
UNION ALL SELECT 'price_lt_200000', metro_code, year FROM panel WHERE median_single_home < 200000
UNION ALL SELECT 'year_2016', metro_code, year FROM panel WHERE median_single_home > 0 AND year = 2016
UNION ALL SELECT concat('area_', metro_code), metro_code, year FROM panel
WHERE median_single_home > 0 AND metro_code IN (39900, 15980, 35620, 44700, 46700, 19100, 42660,
                                                37980, 41180, 14500, 27180, 33780, 19060, 48260, 45460)
