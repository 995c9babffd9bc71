-- uses: rule_overload, rule_unassigned, rule_department_mismatch
-- uses: rule_duplicate_section, rule_time_overlap
FROM rule_overload
UNION ALL FROM rule_unassigned
UNION ALL FROM rule_department_mismatch
UNION ALL FROM rule_duplicate_section
UNION ALL FROM rule_time_overlap
