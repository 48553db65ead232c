-- uses: check_duplicate_keys, check_missing_values, check_references
-- uses: check_value_ranges, check_municipality_count, check_state_reconciliation
SELECT * FROM check_duplicate_keys
UNION ALL SELECT * FROM check_missing_values
UNION ALL SELECT * FROM check_references
UNION ALL SELECT * FROM check_value_ranges
UNION ALL SELECT * FROM check_municipality_count
UNION ALL SELECT * FROM check_state_reconciliation
