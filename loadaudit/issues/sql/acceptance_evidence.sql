-- uses: standard_findings
WITH checklist(requirement, rule_name) AS (
    VALUES ('FR-01', 'Overload'), ('FR-02', 'DepartmentMismatch'), ('FR-03', 'Unassigned'),
        ('FR-04', 'DuplicateSection'), ('FR-04', 'TimeOverlap')
),
in_data AS (
    SELECT DISTINCT upper(rule_name) AS rule, upper(rtrim(row_key, ' ')) FROM standard_findings
),
in_log AS (
    SELECT DISTINCT upper(rtrim(rule_name, ' ')) AS rule, upper(rtrim(row_key, ' '))
    FROM issue_log
    WHERE upper(rtrim(table_name, ' ')) = 'CAMPUS_SECTIONS_ASSIGNMENTS'
),
data_only AS (FROM in_data EXCEPT FROM in_log),
log_only AS (FROM in_log EXCEPT FROM in_data)
SELECT *, missed = 0 AS passed
FROM (
    SELECT
        *,
        (SELECT count(*) FROM in_data WHERE rule = upper(rule_name)) AS expected,
        (SELECT count(*) FROM in_log WHERE rule = upper(rule_name)) AS logged,
        (SELECT count(*) FROM data_only WHERE rule = upper(rule_name)) AS missed,
        (SELECT count(*) FROM log_only WHERE rule = upper(rule_name)) AS stale
    FROM checklist
)
