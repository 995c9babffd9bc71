-- uses: curate_faculty, curate_courses
SELECT 'faculty_id' AS column_name, faculty_id AS key_value FROM curate_faculty
UNION ALL
SELECT 'course_code', course_code FROM curate_courses
