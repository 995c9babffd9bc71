-- uses: parsed_assignments
SELECT
    section_id,
    assignment.faculty_id,
    assignment.course_code,
    person.department AS faculty_department,
    course.department AS course_department
FROM parsed_assignments AS assignment
JOIN campus_faculty AS person ON person_key = upper(trim(person.faculty_id, ' '))
JOIN campus_courses AS course ON course_key = upper(trim(course.course_code, ' '))
