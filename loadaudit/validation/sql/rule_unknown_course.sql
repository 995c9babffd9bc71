-- uses: parsed_assignments, curate_courses
SELECT
    'UnknownCourse' AS rule_name, 'Medium' AS severity, 'campus_sections_assignments' AS table_name,
    section_id AS row_key,
    if(course_key <> '', 'Unknown course code: ' || course_code, 'Missing course code') AS details
FROM parsed_assignments
ANTI JOIN curate_courses AS course ON course.course_code = course_key
