SELECT * EXCLUDE (place) FROM ${ranked_company_rows} WHERE place = 1
