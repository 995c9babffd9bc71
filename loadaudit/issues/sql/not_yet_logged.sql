-- uses: standard_findings
SELECT *
FROM standard_findings AS finding
ANTI JOIN issue_log AS issue
    ON upper(finding.rule_name) = upper(rtrim(issue.rule_name, ' '))
    AND upper(finding.table_name) = upper(rtrim(issue.table_name, ' '))
    AND upper(rtrim(finding.row_key, ' ')) IS NOT DISTINCT FROM upper(rtrim(issue.row_key, ' '))
