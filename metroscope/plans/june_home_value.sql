SELECT area_code, year, home_value FROM home
