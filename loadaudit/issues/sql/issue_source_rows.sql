-- uses: issue_sections, parsed_assignments
WITH hits AS (
    SELECT issue_id, section_key
    FROM issue_log
    JOIN parsed_assignments ON coalesce(person_key, '') = coalesce(upper(trim(row_key, ' ')), '')
    WHERE rule_name IN ('Overload', 'Unassigned')
    UNION ALL
    SELECT issue_id, assignment.section_key
    FROM issue_sections AS named
    JOIN parsed_assignments AS assignment ON coalesce(assignment.section_key, '') = named.section_key
)
SELECT
    issue.issue_id, rule_name, row_key,
    count(hits.issue_id) AS source_rows, min(nullif(section_key, '')) AS first_section
FROM issue_log AS issue
LEFT JOIN hits ON hits.issue_id = issue.issue_id
GROUP BY ALL
