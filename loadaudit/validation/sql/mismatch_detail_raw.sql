-- uses: parsed_assignments
SELECT
    section_id,
    assignment.faculty_id,
    assignment.course_code,
    person.department AS faculty_department,
    course.department AS course_department
FROM parsed_assignments AS assignment
JOIN campus_faculty AS person ON collated_person = upper(rtrim(person.faculty_id, ' '))
JOIN campus_courses AS course
    ON upper(rtrim(assignment.course_code, ' ')) = upper(rtrim(course.course_code, ' '))
WHERE nullif(upper(trim(person.department, ' ')), '')
    <> nullif(upper(trim(course.department, ' ')), '')
