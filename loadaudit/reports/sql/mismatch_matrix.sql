-- uses: parsed_assignments, curate_faculty, curate_courses, allowed_pairs
SELECT
    person.department AS faculty_department,
    course.department AS course_department,
    count(*) AS row_count,
    count(DISTINCT person_key) AS people,
    coalesce(sum(hours) FILTER (hours > 0 AND hours <= 168), 0)::DECIMAL(20, 2) AS hours,
    permit.course_department IS NOT NULL AS allowed
FROM parsed_assignments
JOIN curate_faculty AS person ON person.faculty_id = person_key
JOIN curate_courses AS course ON course.course_code = course_key
LEFT JOIN allowed_pairs AS permit
    ON permit.faculty_department = person.department AND permit.course_department = course.department
WHERE person.department <> course.department
GROUP BY ALL
