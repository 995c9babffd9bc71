-- uses: open_exceptions, issue_sections, parsed_assignments, curate_faculty, curate_courses
WITH routes AS (
    SELECT issue_id, department
    FROM issue_log
    JOIN curate_faculty ON faculty_id = upper(trim(row_key, ' '))
    WHERE rule_name = 'Overload' AND department IS NOT NULL
    UNION
    SELECT issue_id, department
    FROM issue_sections
    JOIN parsed_assignments USING (section_key)
    JOIN curate_courses AS course ON course.course_code = course_key
    WHERE section_key <> '' AND department IS NOT NULL
)
SELECT department, issue_id, rule_name, severity, row_key, details, detected_on
FROM open_exceptions
LEFT JOIN routes USING (issue_id)
