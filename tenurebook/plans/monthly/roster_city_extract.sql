SELECT * EXCLUDE (kind) FROM city_grids WHERE kind = 'roster'
