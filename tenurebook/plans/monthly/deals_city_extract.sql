SELECT * EXCLUDE (kind, date_slice), date_slice AS date_deal FROM city_grids WHERE kind = 'deals'
