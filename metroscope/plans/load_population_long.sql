SELECT trim(gc_target_geo_id2) AS geo_id, gc_display_label2 AS short_label,
       contains(gc_display_label2, ' Metro Area') AND contains(gc_display_label, 'United States - ') AS is_metro,
       CAST(unnest([2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017]) AS INTEGER) AS year,
       CAST(unnest([respop72010, respop72011, respop72012, respop72013,
                    respop72014, respop72015, respop72016, respop72017]) AS BIGINT) AS population
FROM pop_estimates
