-- uses: parsed_assignments, known_keys
WITH mentions(table_name, column_name, key_value) AS (
    SELECT 'campus_sections_assignments', 'faculty_id', person_key FROM parsed_assignments
    UNION ALL
    SELECT 'campus_sections_assignments', 'course_code', course_key FROM parsed_assignments
    UNION ALL
    SELECT 'campus_faculty_availability', 'faculty_id', upper(trim(faculty_id, ' '))
    FROM campus_faculty_availability
)
SELECT *, count(*) AS row_count
FROM mentions
ANTI JOIN known_keys USING (column_name, key_value)
WHERE key_value <> ''
GROUP BY ALL
