SELECT DISTINCT
    upper(trim(faculty_department, ' ')) AS faculty_department,
    upper(trim(course_department, ' ')) AS course_department
FROM department_allowlist
