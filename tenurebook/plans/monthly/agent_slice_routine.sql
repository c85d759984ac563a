SELECT * FROM slices SEMI JOIN closed USING (date_slice)
