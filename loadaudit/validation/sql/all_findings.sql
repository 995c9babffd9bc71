-- uses: standard_findings, rule_bad_hours
FROM standard_findings
UNION ALL FROM rule_bad_hours
