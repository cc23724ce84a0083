SELECT * FROM ${dates_as_read} WHERE year(dt_st_cadastral) >= 1900 AND year(dt_inicio) >= 1900
