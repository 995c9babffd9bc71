-- uses: unmatched_with_reason
SELECT
    'Unassigned' AS rule_name, 'High' AS severity, 'campus_sections_assignments' AS table_name,
    faculty_id AS row_key,
    CASE reason
        WHEN 'missing' THEN 'Missing Faculty ID'
        ELSE format('Invalid FacultyID: {} (not found in campus_faculty)', faculty_id)
    END AS details
FROM unmatched_with_reason
