SELECT area_code, year, population FROM population
