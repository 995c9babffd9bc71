-- uses: rule_unassigned, rule_department_mismatch, rule_bad_hours
FROM rule_unassigned
UNION ALL FROM rule_department_mismatch
UNION ALL FROM rule_bad_hours
