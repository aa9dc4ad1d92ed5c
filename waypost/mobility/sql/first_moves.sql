-- Each user's first change of city.
SELECT * EXCLUDE (change_no) FROM {city_changes} WHERE change_no = 1
