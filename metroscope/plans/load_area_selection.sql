SELECT DISTINCT CAST(trim(line) AS INTEGER) AS area_code FROM area_picks
WHERE regexp_full_match(trim(line), '[0-9]+')
