-- What a standard run appends: all findings but the overlaps that are logged already.
-- uses: standard_findings, not_yet_logged
FROM standard_findings WHERE rule_name <> 'TimeOverlap'
UNION ALL
FROM not_yet_logged WHERE rule_name = 'TimeOverlap'
