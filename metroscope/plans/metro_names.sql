SELECT cbsa_code, cbsa_name, county_count FROM names
