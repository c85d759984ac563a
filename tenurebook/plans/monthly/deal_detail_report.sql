SELECT * EXCLUDE (date_slice, rule_pattern, rule_strict)
FROM details SEMI JOIN closed USING (date_slice)
WHERE rule_strict
