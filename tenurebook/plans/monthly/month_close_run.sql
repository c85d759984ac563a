SELECT output_name, (SELECT date_slice FROM closed) AS date_slice, row_count
FROM (
    VALUES
        ('detail', (SELECT count(*) FROM summary_parts WHERE rule_strict)),
        ('summary', (
            SELECT count(DISTINCT (city_name, hsd_name, msd_name, rieltor_name))
            FROM summary_parts WHERE rule_strict
        )),
        ('slice', (SELECT count(*) FROM slices SEMI JOIN closed USING (date_slice))),
        ('roster_extract', (SELECT count(*) FROM city_grids WHERE kind = 'roster')),
        ('deals_extract', (SELECT count(*) FROM city_grids WHERE kind = 'deals')),
        ('deposits_extract', (SELECT count(*) FROM city_grids WHERE kind = 'deposits'))
) AS outputs (output_name, row_count)
