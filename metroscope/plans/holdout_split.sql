SELECT metro_code, year, is_train FROM split
