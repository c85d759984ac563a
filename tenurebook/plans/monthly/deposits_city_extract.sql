SELECT * EXCLUDE (kind, date_slice), date_slice AS date_deposit
FROM city_grids
WHERE kind = 'deposits'
