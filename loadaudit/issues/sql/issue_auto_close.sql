-- uses: open_exceptions, all_findings
WITH resolved AS (
    SELECT issue_id
    FROM open_exceptions AS issue
    ANTI JOIN all_findings AS finding
        ON upper(finding.rule_name) = upper(rtrim(issue.rule_name, ' '))
        AND upper(rtrim(finding.row_key, ' ')) IS NOT DISTINCT FROM upper(rtrim(issue.row_key, ' '))
    WHERE upper(rtrim(table_name, ' ')) = 'CAMPUS_SECTIONS_ASSIGNMENTS'
        AND upper(rtrim(rule_name, ' ')) IN (
            'OVERLOAD', 'UNASSIGNED', 'DEPARTMENTMISMATCH', 'DUPLICATESECTION', 'TIMEOVERLAP',
            'BADHOURS'
        )
)
SELECT * REPLACE (if(issue_id IN (FROM resolved), 'Closed', status) AS status)
FROM issue_log
