-- uses: overloaded_totals
SELECT
    'Overload' AS rule_name, 'High' AS severity, 'campus_sections_assignments' AS table_name,
    faculty_id AS row_key,
    format('Assigned {} > Maxload {}', hours::VARCHAR, max_load_hours_per_week) AS details
FROM overloaded_totals
