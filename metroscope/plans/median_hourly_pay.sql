SELECT area_code, year, median_pay FROM median_pay
