-- uses: mismatch_detail
SELECT
    'DepartmentMismatch' AS rule_name, 'Medium' AS severity,
    'campus_sections_assignments' AS table_name,
    section_id AS row_key,
    format(
        'FacultyDept={}; CourseDept={}; FacultyID={}; CourseCode={}',
        faculty_department, course_department, faculty_id, course_code
    ) AS details
FROM mismatch_detail
