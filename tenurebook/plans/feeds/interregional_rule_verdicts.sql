SELECT commission_id, loaded_at, rule_base, rule_pattern, rule_strict FROM commission_verdicts
