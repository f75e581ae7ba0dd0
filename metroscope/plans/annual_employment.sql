SELECT area_code, year, employment FROM employment
